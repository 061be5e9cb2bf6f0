SELECT * FROM raw_postings
UNION ALL
SELECT * FROM postings_staging ANTI JOIN raw_postings USING (posting_id, loaded_at)
