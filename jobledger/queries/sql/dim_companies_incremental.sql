WITH newest AS (
  SELECT * FROM (SELECT * FROM raw_postings UNION ALL SELECT * FROM postings_staging)
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC,
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
),
earlier AS (
  SELECT company, count(*) AS posting_count, count(DISTINCT category) AS category_count,
    round(avg(salary_max)) AS avg_salary_max, round(avg(salary_min)) AS avg_salary_min
  FROM latest
  WHERE company IS NOT NULL
  GROUP BY company
),
later AS (
  SELECT company, count(*) AS posting_count, count(DISTINCT category) AS category_count,
    round(avg(salary_max)) AS avg_salary_max, round(avg(salary_min)) AS avg_salary_min
  FROM newest
  WHERE company IS NOT NULL
  GROUP BY company
)
SELECT company,
  CASE WHEN company IN (SELECT company FROM earlier) THEN 'changed' ELSE 'added' END AS change_kind,
  * EXCLUDE (company)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT company, 'removed', NULL, NULL, NULL, NULL FROM earlier ANTI JOIN later USING (company)
