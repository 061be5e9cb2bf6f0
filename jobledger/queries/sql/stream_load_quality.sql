SELECT loaded_at, count(*) AS captures, count(*) - count(posting_id) AS null_ids,
  count(*) - count(title) AS null_titles, count(*) - count(salary_min + salary_max) AS missing_salaries,
  count(DISTINCT posting_id) FILTER (copies > 1) AS repeated_ids,
  loaded_at IS NOT NULL AND count(posting_id) = count(*) AND count(title) = count(*) AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY loaded_at, posting_id) AS copies FROM raw_postings)
GROUP BY loaded_at
