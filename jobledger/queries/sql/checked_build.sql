WITH complete AS (
  SELECT * FROM raw_postings
  WHERE posting_id IS NOT NULL AND title IS NOT NULL AND loaded_at IS NOT NULL
),
newest AS (
  SELECT * FROM complete
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC,
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
),
paid AS (SELECT * FROM newest WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL),
sizes (relation, row_count) AS (
  SELECT 'stg_postings', count(*) FROM complete
  UNION ALL SELECT 'int_postings_deduplicated', count(*) FROM newest
  UNION ALL SELECT 'snap_postings', count(*) FROM newest
  UNION ALL SELECT 'int_postings_current', count(*) FROM newest
  UNION ALL SELECT 'int_postings_enriched', count(*) FROM paid
  UNION ALL SELECT 'fct_postings', count(*) FROM paid
  UNION ALL SELECT 'agg_postings_by_category', count(*) FROM (SELECT DISTINCT category FROM paid)
  UNION ALL SELECT 'dim_companies', count(DISTINCT company) FROM newest
  UNION ALL SELECT 'dim_categories', count(DISTINCT category) FROM newest
  UNION ALL SELECT 'time_spine', 3653
)
SELECT 'cleaned' AS attempt, relation, 'built' AS status, row_count FROM sizes
UNION ALL
SELECT 'as_is', relation, CASE WHEN built THEN 'built' ELSE 'skipped' END,
  CASE WHEN built THEN row_count END
FROM (
  SELECT *,
    relation = 'time_spine' OR (SELECT count(*) FROM complete) = (SELECT count(*) FROM raw_postings)
      AS built
  FROM sizes)
