SELECT category, count(*) AS posting_count, rank() OVER (ORDER BY count(*)) AS bar_position
FROM facts
GROUP BY category
