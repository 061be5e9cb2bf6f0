WITH seen AS (
  SELECT * FROM fetched
  WHERE posting_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY posting_id, loaded_at ORDER BY
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
),
changed AS (
  SELECT * FROM seen
  WINDOW w AS (PARTITION BY posting_id ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1
    OR salary_min IS DISTINCT FROM lag(salary_min) OVER w
    OR salary_max IS DISTINCT FROM lag(salary_max) OVER w
    OR description IS DISTINCT FROM lag(description) OVER w
)
SELECT posting_id, title, company, salary_min, salary_max, description, loaded_at AS dbt_valid_from,
  lead(loaded_at) OVER (PARTITION BY posting_id ORDER BY loaded_at) AS dbt_valid_to
FROM changed
