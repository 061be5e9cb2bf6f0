SELECT posting_id, dbt_valid_from, f.company, f.category, salary_max, c.postings AS company_postings,
  c.pay AS company_avg_salary_max, k.pay AS category_avg_salary_max,
  salary_max - c.pay AS gap_to_company, salary_max - k.pay AS gap_to_category
FROM facts f
LEFT JOIN (SELECT company, count(*) AS postings, round(avg(salary_max)) AS pay FROM latest GROUP BY 1) c
  ON c.company = f.company
LEFT JOIN (SELECT category, round(avg(salary_max)) AS pay FROM latest GROUP BY 1) k
  ON k.category = f.category
