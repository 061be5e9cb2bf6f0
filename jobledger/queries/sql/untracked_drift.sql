SELECT * FROM (
  SELECT dbt_scd_id, v.posting_id,
    unnest(['title', 'company', 'location', 'category']) AS column_name,
    unnest([v.title, v.company, v.location, v.category]) AS stored_value,
    unnest([s.title, s.company, s.location, s.category]) AS latest_value
  FROM open_versions v JOIN latest s ON s.posting_id = v.posting_id
  WHERE v.salary_min IS NOT DISTINCT FROM s.salary_min
    AND v.salary_max IS NOT DISTINCT FROM s.salary_max
    AND v.description IS NOT DISTINCT FROM s.description)
WHERE stored_value IS DISTINCT FROM latest_value
