SELECT category, company, rank() OVER (PARTITION BY category ORDER BY count(*) DESC) AS company_rank,
  count(*) AS posting_count, count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share,
  avg(midpoint) AS avg_salary
FROM facts
WHERE company IS NOT NULL
GROUP BY category, company
QUALIFY company_rank <= 10
