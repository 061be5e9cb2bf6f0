SELECT md5(posting_id || '|2026-11-01 00:00:00') AS dbt_scd_id, *,
  TIMESTAMP '2026-11-01' AS dbt_updated_at, TIMESTAMP '2026-11-01' AS dbt_valid_from,
  CAST(NULL AS TIMESTAMP) AS dbt_valid_to
FROM deduplicated
WHERE posting_id IS NOT NULL
