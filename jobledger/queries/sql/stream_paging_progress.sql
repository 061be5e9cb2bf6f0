WITH terms AS (
  SELECT loaded_at, term, count(*) FILTER (accepted) AS pages_accepted,
    count(*) FILTER (page >= 1 AND NOT accepted) AS others,
    bool_or(accepted AND page >= pagecount) AS complete
  FROM judged_pages
  GROUP BY loaded_at, term
)
SELECT t.loaded_at, t.term, pages_accepted,
  CASE WHEN complete OR n.page IS NOT NULL THEN 0 ELSE others END AS pages_waiting,
  complete OR n.page IS NOT NULL AS finished,
  CASE WHEN complete THEN 'complete' WHEN n.page IS NULL THEN 'missing'
    WHEN n.status <> 'ok' THEN n.status ELSE 'bad_body' END AS stop_reason
FROM terms t
LEFT JOIN judged_pages n ON n.loaded_at = t.loaded_at AND n.term = t.term AND n.page = pages_accepted + 1
