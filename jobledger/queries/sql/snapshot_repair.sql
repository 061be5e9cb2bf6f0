SELECT dbt_scd_id, posting_id, dbt_valid_from, dbt_valid_to,
  CASE WHEN dbt_valid_to IS NULL THEN 'closed' ELSE 'shortened' END AS repair,
  lead(dbt_valid_from) OVER (PARTITION BY posting_id ORDER BY dbt_valid_from) AS repaired_valid_to
FROM snap_postings
WHERE posting_id IS NOT NULL AND (dbt_valid_to IS NULL OR dbt_valid_to > dbt_valid_from)
QUALIFY repaired_valid_to < coalesce(dbt_valid_to, TIMESTAMP 'infinity')
UNION ALL
SELECT dbt_scd_id, posting_id, dbt_valid_from, dbt_valid_to, 'dropped', NULL
FROM snap_postings
WHERE posting_id IS NOT NULL AND dbt_valid_to <= dbt_valid_from
