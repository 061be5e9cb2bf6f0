SELECT * EXCLUDE (created_at)
FROM latest JOIN (SELECT posting_id, count(*) AS captures FROM raw_postings GROUP BY 1) USING (posting_id)
