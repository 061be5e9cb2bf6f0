SELECT grouping(company) = 0 AS by_company, grouping(category) = 0 AS by_category,
  grouping(created_month) = 0 AS by_month, company, category, created_month,
  avg(midpoint) AS avg_salary, count(posting_id) AS active_postings
FROM (SELECT *, CAST(date_trunc('month', created) AS DATE) AS created_month FROM facts)
GROUP BY CUBE (company, category, created_month)
HAVING count(*) > 0
