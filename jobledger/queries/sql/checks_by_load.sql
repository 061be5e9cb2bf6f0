WITH checks (loaded_at, relation, column_name, check_name, failures) AS (
  SELECT load, unnest(['raw_postings', 'stg_postings']), 'posting_id', 'not_null',
    count(*) - count(posting_id)
  FROM raw_after_loads GROUP BY load
  UNION ALL
  SELECT load, unnest(['raw_postings', 'stg_postings']), 'title', 'not_null', count(*) - count(title)
  FROM raw_after_loads GROUP BY load
  UNION ALL
  SELECT load, 'raw_postings', 'loaded_at', 'not_null', count(*) - count(loaded_at)
  FROM raw_after_loads GROUP BY load
  UNION ALL
  SELECT load, 'int_postings_deduplicated', 'posting_id', 'not_null', count(*) - count(posting_id)
  FROM latest_after_loads GROUP BY load
  UNION ALL
  SELECT load, 'int_postings_deduplicated', 'title', 'not_null', count(*) - count(title)
  FROM latest_after_loads GROUP BY load
  UNION ALL
  SELECT load, 'int_postings_deduplicated', 'posting_id', 'unique',
    count(posting_id) - count(DISTINCT posting_id)
  FROM latest_after_loads GROUP BY load
)
SELECT *, failures = 0 AS passed FROM checks
