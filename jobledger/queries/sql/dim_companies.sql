SELECT company, count(*) AS posting_count, count(DISTINCT category) AS category_count,
  round(avg(salary_max)) AS avg_salary_max, round(avg(salary_min)) AS avg_salary_min
FROM latest
WHERE company IS NOT NULL
GROUP BY company
