WITH loads AS (
  SELECT posting_id, loaded_at, CAST(loaded_at AS DATE) AS load_day,
    CAST(min(loaded_at) OVER (PARTITION BY posting_id) AS DATE) AS first_day
  FROM raw_postings
  WHERE loaded_at IS NOT NULL
),
days AS (
  SELECT CAST(unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY)) AS DATE) AS load_day
  FROM loads
)
SELECT load_day, count(DISTINCT loaded_at) AS runs, count(loaded_at) AS captures,
  count(DISTINCT posting_id) AS postings,
  count(DISTINCT posting_id) FILTER (first_day = load_day) AS new_postings,
  CASE count(DISTINCT loaded_at) WHEN 0 THEN 'missed' WHEN 1 THEN 'normal' ELSE 'repeated' END AS day_status
FROM days LEFT JOIN loads USING (load_day)
GROUP BY load_day
