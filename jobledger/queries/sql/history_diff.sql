WITH earlier AS (
  SELECT * FROM snap_postings
  WHERE posting_id IS NOT NULL AND dbt_valid_from <= TIMESTAMP '2026-08-01'
    AND (dbt_valid_to IS NULL OR dbt_valid_to > TIMESTAMP '2026-08-01')
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY dbt_valid_from DESC) = 1
),
later AS (
  SELECT * FROM snap_postings
  WHERE posting_id IS NOT NULL AND dbt_valid_from <= TIMESTAMP '2026-09-15'
    AND (dbt_valid_to IS NULL OR dbt_valid_to > TIMESTAMP '2026-09-15')
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY dbt_valid_from DESC) = 1
)
SELECT coalesce(o.posting_id, n.posting_id) AS posting_id,
  CASE WHEN o.posting_id IS NULL THEN 'added' WHEN n.posting_id IS NULL THEN 'removed'
    ELSE 'changed' END AS change_kind,
  o.salary_min AS old_salary_min, o.salary_max AS old_salary_max,
  n.salary_min AS new_salary_min, n.salary_max AS new_salary_max,
  CASE WHEN o.posting_id = n.posting_id THEN o.description IS DISTINCT FROM n.description END
    AS description_changed
FROM earlier o FULL JOIN later n ON o.posting_id = n.posting_id
WHERE o.posting_id IS NULL OR n.posting_id IS NULL OR NOT (
  o.salary_min IS NOT DISTINCT FROM n.salary_min
  AND o.salary_max IS NOT DISTINCT FROM n.salary_max
  AND o.description IS NOT DISTINCT FROM n.description)
