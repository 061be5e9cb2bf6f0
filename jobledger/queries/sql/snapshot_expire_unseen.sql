SELECT dbt_scd_id, posting_id, dbt_valid_from,
  CASE WHEN expired THEN TIMESTAMP '2026-11-01' ELSE dbt_valid_to END AS dbt_valid_to, expired
FROM (
  SELECT *, dbt_valid_to IS NULL AND NOT EXISTS (
    SELECT 1 FROM raw_postings r
    WHERE r.posting_id = v.posting_id
      AND r.loaded_at >= (SELECT max(loaded_at) FROM raw_postings) - INTERVAL 720 HOURS) AS expired
  FROM snap_postings v)
