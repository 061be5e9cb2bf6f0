WITH postings AS (
  SELECT * FROM fetched
  WHERE posting_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at,
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
)
SELECT category, count(*) AS posting_count, count(DISTINCT company) AS company_count,
  round(avg(round((salary_min + salary_max) / 2))) AS avg_salary,
  round(min(salary_min)) AS min_salary, round(max(salary_max)) AS max_salary,
  round(avg(salary_max - salary_min)) AS avg_range
FROM postings
WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
GROUP BY category
