WITH monthly AS (
  SELECT category, CAST(date_trunc('month', created) AS DATE) AS created_month,
    avg(midpoint) AS avg_salary, count(posting_id) AS active_postings
  FROM facts
  WHERE created IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.*, p.avg_salary AS previous_avg_salary, coalesce(p.active_postings, 0) AS previous_postings,
  m.avg_salary / nullif(p.avg_salary, 0) AS salary_ratio
FROM monthly m
LEFT JOIN monthly p ON p.category IS NOT DISTINCT FROM m.category
  AND p.created_month = m.created_month - INTERVAL 1 MONTH
