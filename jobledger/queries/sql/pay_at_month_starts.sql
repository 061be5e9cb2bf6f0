SELECT as_of, category, count(*) AS postings, count(salary_min + salary_max) AS salaried,
  avg((salary_min + salary_max) / 2) AS avg_salary
FROM generate_series(TIMESTAMP '2026-07-01', TIMESTAMP '2026-09-01', INTERVAL 1 MONTH) starts (as_of)
JOIN snap_postings ON dbt_valid_from <= as_of AND (dbt_valid_to IS NULL OR dbt_valid_to > as_of)
GROUP BY as_of, category
