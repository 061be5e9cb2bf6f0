SELECT posting_id, title, salary_min, salary_max, description, loaded_at AS dbt_valid_from,
  lead(loaded_at) OVER (PARTITION BY posting_id ORDER BY loaded_at) AS dbt_valid_to
FROM edits
