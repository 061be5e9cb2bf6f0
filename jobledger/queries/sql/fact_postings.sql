SELECT * EXCLUDE (dbt_scd_id, dbt_updated_at, midpoint, experience_level),
  round(midpoint) AS salary_midpoint, experience_level, substr(description, 1, 100) AS description_preview
FROM facts
