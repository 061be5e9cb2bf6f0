SELECT * FROM raw_postings
UNION ALL
SELECT * FROM inserted
