WITH objects AS (
  SELECT * FROM (SELECT loaded_at, unnest(json_extract(doc, '$.results[*]')) AS d FROM parsed_pages)
  WHERE json_type(d) = 'OBJECT'
),
fields AS (
  SELECT loaded_at, unnest(json_keys(d)) AS field_name, unnest(json_type(d, '$.*')) AS kind FROM objects
),
named AS (
  SELECT loaded_at, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
      ELSE lower(kind) END AS json_type
  FROM fields
)
SELECT loaded_at, field_name, json_type, count(*) AS documents,
  field_name IN ('id', 'title', 'company', 'location', 'salary_min', 'salary_max', 'description',
    'created', 'category', 'redirect_url') AS is_loaded,
  min(loaded_at) OVER (PARTITION BY field_name, json_type) AS first_run
FROM named
GROUP BY loaded_at, field_name, json_type
