SELECT category, count(*) AS posting_count, count(DISTINCT company) AS company_count,
  round(avg(round((salary_min + salary_max) / 2))) AS avg_salary,
  round(min(salary_min)) AS min_salary, round(max(salary_max)) AS max_salary,
  round(avg(salary_max - salary_min)) AS avg_range
FROM facts
GROUP BY category
