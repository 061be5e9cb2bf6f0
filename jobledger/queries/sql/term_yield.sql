WITH finds AS (
  SELECT term, posting_id,
    count(DISTINCT term) OVER (PARTITION BY posting_id) = 1 AS is_exclusive,
    NOT EXISTS (SELECT 1 FROM raw_postings r WHERE r.posting_id = results.posting_id) AS is_new
  FROM results
)
SELECT term, count(is_new) AS result_count, count(DISTINCT posting_id) AS postings,
  count(DISTINCT posting_id) FILTER (is_exclusive) AS exclusive_postings,
  count(DISTINCT posting_id) FILTER (is_new) AS new_postings
FROM (SELECT DISTINCT term FROM api_pages) LEFT JOIN finds USING (term)
GROUP BY term
