SELECT CAST(loaded_at AS DATE) AS load_day, CAST(sum(copies) AS BIGINT) AS rows_before,
  count(*) AS rows_after, count(DISTINCT posting_id) AS postings
FROM (SELECT *, count(*) AS copies FROM raw_postings GROUP BY ALL)
GROUP BY 1
