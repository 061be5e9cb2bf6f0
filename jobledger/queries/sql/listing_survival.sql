WITH postings AS (
  SELECT first(category ORDER BY loaded_at, category) AS category,
    CAST(max(loaded_at) AS DATE) - CAST(min(loaded_at) AS DATE) + 1 AS days_listed,
    max(loaded_at) + INTERVAL 336 HOURS < (SELECT max(loaded_at) FROM raw_postings) AS has_ended
  FROM raw_postings
  WHERE posting_id IS NOT NULL AND loaded_at IS NOT NULL
  GROUP BY posting_id
),
lengths AS (
  SELECT category, days_listed, count(*) FILTER (has_ended) AS ended,
    count(*) FILTER (NOT has_ended) AS running,
    CAST(sum(count(*)) OVER (PARTITION BY category ORDER BY days_listed DESC) AS BIGINT) AS at_risk
  FROM postings
  GROUP BY category, days_listed
)
SELECT *,
  round(product(1 - ended / at_risk) OVER (PARTITION BY category ORDER BY days_listed), 9) AS survival
FROM lengths
