WITH checks (relation, column_name, check_name, failures) AS (
  SELECT 'raw_postings', 'posting_id', 'not_null', count(*) - count(posting_id) FROM raw_postings
  UNION ALL
  SELECT 'raw_postings', 'title', 'not_null', count(*) - count(title) FROM raw_postings
  UNION ALL
  SELECT 'raw_postings', 'loaded_at', 'not_null', count(*) - count(loaded_at) FROM raw_postings
  UNION ALL
  SELECT 'stg_postings', 'posting_id', 'not_null', count(*) - count(posting_id) FROM typed
  UNION ALL
  SELECT 'stg_postings', 'title', 'not_null', count(*) - count(title) FROM typed
  UNION ALL
  SELECT 'int_postings_deduplicated', 'posting_id', 'not_null', count(*) - count(posting_id) FROM latest
  UNION ALL
  SELECT 'int_postings_deduplicated', 'title', 'not_null', count(*) - count(title) FROM latest
  UNION ALL
  SELECT 'int_postings_deduplicated', 'posting_id', 'unique', count(*)
  FROM (SELECT posting_id FROM latest GROUP BY posting_id HAVING count(posting_id) > 1)
)
SELECT *, failures = 0 AS passed FROM checks
