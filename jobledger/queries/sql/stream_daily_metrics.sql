SELECT CAST(created AS DATE) AS metric_day, category, avg((salary_min + salary_max) / 2) AS avg_salary,
  count(*) AS active_postings
FROM deduplicated
WHERE posting_id IS NOT NULL AND salary_min IS NOT NULL AND salary_max IS NOT NULL
GROUP BY 1, 2
