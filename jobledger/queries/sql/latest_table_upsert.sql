WITH stored AS (SELECT * EXCLUDE (created_at) FROM latest WHERE posting_id IS NOT NULL),
batch AS (
  SELECT * FROM postings_staging
  WHERE posting_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC,
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
),
written AS (
  SELECT b.*, CASE WHEN s.posting_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
  FROM batch b LEFT JOIN stored s ON s.posting_id = b.posting_id
  WHERE s.loaded_at IS NULL OR b.loaded_at > s.loaded_at
)
SELECT * FROM written
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN written USING (posting_id)
