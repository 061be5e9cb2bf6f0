SELECT * FROM snap_postings
WHERE dbt_valid_from <= TIMESTAMP '2026-08-15'
  AND (dbt_valid_to IS NULL OR dbt_valid_to > TIMESTAMP '2026-08-15')
