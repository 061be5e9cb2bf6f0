WITH sources AS (
  SELECT *, (salary_min, salary_max, description) AS state,
    state IS DISTINCT FROM lag(state) OVER (PARTITION BY posting_id ORDER BY load) AS is_edit
  FROM latest_after_loads
  WHERE posting_id IS NOT NULL
),
-- A stored version stays open for as long as no snapshot has seen its posting differ.
surviving AS (
  SELECT l.load, v.*
  FROM loads l, open_versions v
  WHERE NOT EXISTS (
    SELECT 1 FROM sources s
    WHERE s.posting_id = v.posting_id AND s.load <= l.load
      AND s.state IS DISTINCT FROM (v.salary_min, v.salary_max, v.description))
),
-- Any other posting has the version that its last edit opened.
opened AS (
  SELECT e.* REPLACE (l.load AS load)
  FROM loads l JOIN sources e ON e.is_edit AND e.load <= l.load
  QUALIFY row_number() OVER (PARTITION BY l.load, e.posting_id ORDER BY e.load DESC) = 1
),
listed AS (
  SELECT load, category, company, salary_min, salary_max FROM surviving
  UNION ALL
  SELECT load, category, company, salary_min, salary_max
  FROM opened ANTI JOIN surviving USING (load, posting_id)
)
SELECT load AS loaded_at, category, count(*) AS posting_count,
  count(DISTINCT company) AS company_count,
  round(avg(round((salary_min + salary_max) / 2))) AS avg_salary,
  round(min(salary_min)) AS min_salary, round(max(salary_max)) AS max_salary,
  round(avg(salary_max - salary_min)) AS avg_range
FROM listed
WHERE salary_min + salary_max IS NOT NULL
GROUP BY load, category
