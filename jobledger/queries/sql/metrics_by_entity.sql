SELECT 'posting_id' AS entity, posting_id AS entity_value,
  avg(midpoint) AS avg_salary, count(posting_id) AS active_postings
FROM facts GROUP BY 2
UNION ALL SELECT 'company', company, avg(midpoint), count(posting_id) FROM facts GROUP BY 2
UNION ALL SELECT 'category', category, avg(midpoint), count(posting_id) FROM facts GROUP BY 2
UNION ALL SELECT 'total', NULL, avg(midpoint), count(posting_id) FROM facts
