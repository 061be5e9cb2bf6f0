WITH gaps AS (
  SELECT posting_id, loaded_at, salary_max,
    loaded_at > lag(loaded_at) OVER (PARTITION BY posting_id ORDER BY loaded_at) + INTERVAL 336 HOURS
      AS after_gap
  FROM raw_postings
  WHERE posting_id IS NOT NULL AND loaded_at IS NOT NULL
),
numbered AS (
  SELECT *, count(CASE WHEN after_gap THEN 1 END) OVER (PARTITION BY posting_id ORDER BY loaded_at) AS spell
  FROM gaps
)
SELECT posting_id, min(loaded_at) AS spell_start, max(loaded_at) AS spell_end, count(*) AS captures,
  max(salary_max) AS top_salary
FROM numbered
GROUP BY posting_id, spell
