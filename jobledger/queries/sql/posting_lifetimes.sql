SELECT posting_id, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen, count(*) AS captures,
  count(DISTINCT loaded_at) AS runs,
  CAST(max(loaded_at) AS DATE) - CAST(min(loaded_at) AS DATE) + 1 AS days_listed,
  min(created_at) AS first_created,
  CAST(min(loaded_at) AS DATE) - CAST(min(created_at) AS DATE) AS days_to_discovery
FROM typed
WHERE posting_id IS NOT NULL AND loaded_at IS NOT NULL
GROUP BY posting_id
