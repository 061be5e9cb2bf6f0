SELECT date_day, category, avg((salary_min + salary_max) / 2) AS avg_salary,
  count(posting_id) AS active_postings
FROM (SELECT DATE '2020-01-01' + CAST(n AS INTEGER) AS date_day FROM range(3653) days (n))
JOIN snap_postings ON dbt_valid_from <= date_day AND date_day < coalesce(dbt_valid_to, TIMESTAMP 'infinity')
WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
  AND date_day <= (SELECT CAST(max(dbt_valid_from) AS DATE) + 1 FROM snap_postings)
GROUP BY 1, 2
