SELECT relation, posting_id, count(*) AS record_count
FROM (
  SELECT 'raw_postings' AS relation, posting_id FROM raw_postings
  UNION ALL SELECT 'postings_staging', posting_id FROM postings_staging
  UNION ALL SELECT 'int_postings_current', posting_id FROM open_versions)
GROUP BY relation, posting_id
HAVING count(posting_id) > 1
