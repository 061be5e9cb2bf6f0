WITH salaried AS (SELECT * FROM latest WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL),
sides AS (
  SELECT category, 'latest' AS side FROM latest
  UNION ALL SELECT category, 'salaried' FROM salaried
  UNION ALL SELECT category, 'fact' FROM facts
  UNION ALL
  SELECT category, 'latest_only' FROM salaried s
  WHERE NOT EXISTS (
    SELECT 1 FROM facts f WHERE f.posting_id = s.posting_id AND f.category IS NOT DISTINCT FROM s.category)
  UNION ALL
  SELECT category, 'fact_only' FROM facts f
  WHERE NOT EXISTS (
    SELECT 1 FROM salaried s WHERE f.posting_id = s.posting_id AND f.category IS NOT DISTINCT FROM s.category)
)
SELECT category, count(*) FILTER (side = 'latest') AS latest_count,
  count(*) FILTER (side = 'latest') - count(*) FILTER (side = 'salaried') AS latest_unsalaried,
  count(*) FILTER (side = 'fact') AS fact_count,
  count(*) FILTER (side = 'latest_only') AS latest_only,
  count(*) FILTER (side = 'fact_only') AS fact_only
FROM sides
GROUP BY category
