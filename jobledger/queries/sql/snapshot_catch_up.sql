WITH missed AS (
  SELECT DISTINCT loaded_at AS run FROM raw_postings
  WHERE loaded_at > coalesce((SELECT max(dbt_valid_from) FROM snap_postings), TIMESTAMP '-infinity')
),
-- What the snapshot of each missed run would have seen of each posting.
sources AS (
  SELECT run, c.* FROM missed JOIN run_captures c ON c.loaded_at <= run
  QUALIFY row_number() OVER (PARTITION BY run, posting_id ORDER BY loaded_at DESC) = 1
),
opened AS (
  SELECT * FROM sources s
  WINDOW w AS (PARTITION BY posting_id ORDER BY run)
  QUALIFY CASE WHEN row_number() OVER w = 1
    THEN NOT EXISTS (
      SELECT 1 FROM open_versions v
      WHERE v.posting_id = s.posting_id
        AND v.salary_min IS NOT DISTINCT FROM s.salary_min
        AND v.salary_max IS NOT DISTINCT FROM s.salary_max
        AND v.description IS NOT DISTINCT FROM s.description)
    ELSE salary_min IS DISTINCT FROM lag(salary_min) OVER w
      OR salary_max IS DISTINCT FROM lag(salary_max) OVER w
      OR description IS DISTINCT FROM lag(description) OVER w END
)
SELECT posting_id, title, salary_min, salary_max, description, loaded_at, dbt_valid_from,
  coalesce(dbt_valid_to, (
    SELECT min(run) FROM sources s
    WHERE s.posting_id = v.posting_id AND NOT (
      v.salary_min IS NOT DISTINCT FROM s.salary_min
      AND v.salary_max IS NOT DISTINCT FROM s.salary_max
      AND v.description IS NOT DISTINCT FROM s.description))) AS dbt_valid_to
FROM snap_postings v
UNION ALL
SELECT posting_id, title, salary_min, salary_max, description, loaded_at, run,
  lead(run) OVER (PARTITION BY posting_id ORDER BY run)
FROM opened
