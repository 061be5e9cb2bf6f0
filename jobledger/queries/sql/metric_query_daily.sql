SELECT CAST(created AS DATE) AS metric_day,
  avg(midpoint) AS avg_salary, count(posting_id) AS active_postings
FROM facts
GROUP BY 1
