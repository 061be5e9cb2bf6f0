SELECT d.category, metric_day, avg(midpoint) AS avg_salary, count(posting_id) AS active_postings,
  count(DISTINCT company) AS company_count
FROM (SELECT DISTINCT category, CAST(created AS DATE) AS metric_day FROM facts) d
JOIN facts f ON f.category IS NOT DISTINCT FROM d.category
  AND CAST(f.created AS DATE) BETWEEN metric_day - 27 AND metric_day
GROUP BY 1, 2
