WITH linked AS (
  SELECT *,
    CASE WHEN posting_id IS NOT NULL THEN lead(dbt_valid_from) OVER w END AS next_from,
    salary_min IS NOT DISTINCT FROM lead(salary_min) OVER w
      AND salary_max IS NOT DISTINCT FROM lead(salary_max) OVER w
      AND description IS NOT DISTINCT FROM lead(description) OVER w AS same_as_next
  FROM snap_postings
  WINDOW w AS (PARTITION BY posting_id ORDER BY dbt_valid_from)
)
SELECT * FROM (
  SELECT dbt_scd_id, unnest([
    CASE WHEN posting_id IS NULL THEN 'null_id' END,
    CASE WHEN dbt_valid_to <= dbt_valid_from THEN 'empty_interval' END,
    CASE WHEN dbt_valid_to IS NULL AND next_from IS NOT NULL THEN 'left_open' END,
    CASE WHEN dbt_valid_to > next_from THEN 'overlap' END,
    CASE WHEN dbt_valid_to < next_from THEN 'gap' END,
    CASE WHEN next_from IS NOT NULL AND same_as_next THEN 'no_change' END,
    CASE WHEN posting_id IS NOT NULL AND next_from IS NULL AND dbt_valid_to IS NOT NULL
      THEN 'closed_last' END]) AS problem,
    posting_id, dbt_valid_from
  FROM linked)
WHERE problem IS NOT NULL
