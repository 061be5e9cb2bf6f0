SELECT * EXCLUDE (dbt_scd_id, dbt_updated_at),
  round((salary_min + salary_max) / 2) AS salary_midpoint,
  CASE WHEN salary_max >= 150000 THEN 'Senior' WHEN salary_max >= 120000 THEN 'Mid-Level'
    ELSE 'Junior' END AS experience_level,
  substr(description, 1, 100) AS description_preview
FROM snapshotted
WHERE dbt_valid_to IS NULL AND salary_min IS NOT NULL AND salary_max IS NOT NULL
