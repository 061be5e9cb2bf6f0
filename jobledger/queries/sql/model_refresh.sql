SELECT 'staging' AS layer, 'stg_postings' AS relation, count(*) AS row_count FROM raw_postings
UNION ALL SELECT 'intermediate', 'int_postings_deduplicated', count(*) FROM latest
UNION ALL SELECT 'intermediate', 'int_postings_current', count(*) FROM open_versions
UNION ALL SELECT 'intermediate', 'int_postings_enriched', count(*) FROM facts
UNION ALL SELECT 'marts', 'fct_postings', count(*) FROM facts
UNION ALL SELECT 'marts', 'agg_postings_by_category', count(*) FROM (SELECT DISTINCT category FROM facts)
UNION ALL SELECT 'marts', 'dim_companies', count(DISTINCT company) FROM latest
UNION ALL SELECT 'marts', 'dim_categories', count(DISTINCT category) FROM latest
UNION ALL SELECT 'marts', 'time_spine', 3653
