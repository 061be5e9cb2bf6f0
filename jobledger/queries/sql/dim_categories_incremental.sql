WITH newest AS (
  SELECT * FROM (SELECT * FROM raw_postings UNION ALL SELECT * FROM postings_staging)
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC,
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
),
earlier AS (
  SELECT category, count(*) AS posting_count, count(DISTINCT company) AS company_count,
    round(avg(salary_max)) AS avg_salary_max, round(avg(salary_min)) AS avg_salary_min
  FROM latest
  WHERE category IS NOT NULL
  GROUP BY category
),
later AS (
  SELECT category, count(*) AS posting_count, count(DISTINCT company) AS company_count,
    round(avg(salary_max)) AS avg_salary_max, round(avg(salary_min)) AS avg_salary_min
  FROM newest
  WHERE category IS NOT NULL
  GROUP BY category
)
SELECT category,
  CASE WHEN category IN (SELECT category FROM earlier) THEN 'changed' ELSE 'added' END AS change_kind,
  * EXCLUDE (category)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT category, 'removed', NULL, NULL, NULL, NULL FROM earlier ANTI JOIN later USING (category)
