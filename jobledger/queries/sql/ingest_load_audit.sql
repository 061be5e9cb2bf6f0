WITH runs AS (
  SELECT loaded_at, count(DISTINCT term) AS terms, count(*) FILTER (accepted) AS pages_accepted,
    (SELECT count(*) FROM fetched f WHERE f.loaded_at = p.loaded_at) AS rows_staged,
    (SELECT count(*) FROM inserted i WHERE i.loaded_at = p.loaded_at) AS rows_inserted
  FROM judged_pages p
  GROUP BY loaded_at
)
SELECT *,
  CAST((SELECT count(*) FROM raw_postings) + sum(rows_inserted) OVER (ORDER BY loaded_at) AS BIGINT)
    AS table_rows,
  rows_staged = 0 AS skipped
FROM runs
