SELECT posting_id, row_number() OVER w AS version_number, title, company, category, salary_min,
  salary_max, description, loaded_at AS dbt_valid_from, lead(loaded_at) OVER w AS dbt_valid_to
FROM edits
WINDOW w AS (PARTITION BY posting_id ORDER BY loaded_at)
