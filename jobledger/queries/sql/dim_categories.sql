SELECT category, count(*) AS posting_count, count(DISTINCT company) AS company_count,
  round(avg(salary_max)) AS avg_salary_max, round(avg(salary_min)) AS avg_salary_min
FROM latest
WHERE category IS NOT NULL
GROUP BY category
