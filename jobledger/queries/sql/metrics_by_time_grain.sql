SELECT grain, CAST(date_trunc(grain, created) AS DATE) AS period_start,
  avg(midpoint) AS avg_salary, count(posting_id) AS active_postings
FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM facts)
GROUP BY 1, 2
