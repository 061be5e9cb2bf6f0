WITH steps AS (
  SELECT posting_id, dbt_valid_from AS changed_at, company,
    lag(salary_min) OVER w AS old_salary_min, lag(salary_max) OVER w AS old_salary_max,
    salary_min AS new_salary_min, salary_max AS new_salary_max,
    lag(salary_min + salary_max) OVER w AS old_sum, salary_min + salary_max AS new_sum,
    CAST(dbt_valid_from AS DATE) - CAST(lag(dbt_valid_from) OVER w AS DATE) AS days
  FROM snap_postings
  WHERE posting_id IS NOT NULL
  WINDOW w AS (PARTITION BY posting_id ORDER BY dbt_valid_from)
)
SELECT * EXCLUDE (old_sum, new_sum, days),
  CASE WHEN old_sum IS NULL AND new_sum IS NULL THEN 'incomplete' WHEN old_sum IS NULL THEN 'disclosed'
    WHEN new_sum IS NULL THEN 'withdrawn' WHEN new_sum > old_sum THEN 'raise'
    WHEN new_sum < old_sum THEN 'cut' ELSE 'reshaped' END AS change_kind,
  CAST(days AS BIGINT) AS days_since_previous
FROM steps
WHERE days IS NOT NULL
  AND (old_salary_min IS DISTINCT FROM new_salary_min OR old_salary_max IS DISTINCT FROM new_salary_max)
