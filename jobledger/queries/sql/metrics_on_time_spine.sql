SELECT date_day, avg(midpoint) AS avg_salary, count(posting_id) AS active_postings,
  CAST(sum(count(posting_id)) OVER (ORDER BY date_day) AS BIGINT) AS postings_to_date
FROM (SELECT DATE '2020-01-01' + CAST(n AS INTEGER) AS date_day FROM range(3653) days (n))
LEFT JOIN facts ON CAST(created AS DATE) = date_day
GROUP BY date_day
