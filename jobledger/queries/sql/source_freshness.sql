SELECT *,
  CASE WHEN age_hours <= 48 THEN 'pass' WHEN age_hours <= 168 THEN 'warn' ELSE 'error' END AS status
FROM (
  SELECT *, (epoch_us(TIMESTAMP '2026-10-28') - epoch_us(newest_load)) / 3600e6 AS age_hours
  FROM (
    SELECT 'raw_postings' AS source_name, max(loaded_at) AS newest_load FROM raw_postings
    UNION ALL SELECT 'postings_staging', max(loaded_at) FROM postings_staging
    UNION ALL SELECT 'api_pages', max(loaded_at) FROM api_pages))
