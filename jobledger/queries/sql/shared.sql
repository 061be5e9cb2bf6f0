-- DuckDB sorts nulls last in both directions, and text by code point.
WITH
-- Every capture, with `created_at` read as ISO 8601 and any zone dropped.
typed AS (
  SELECT *,
    try_cast(regexp_extract(
      created, '^(\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?)?)(Z|[+-]\d\d:\d\d)?$', 1
    ) AS TIMESTAMP) AS created_at
  FROM raw_postings
),
-- The latest capture of each posting. Null ids form one posting.
latest AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC,
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
),
deduplicated AS (
  SELECT posting_id, title, company, location, salary_max, salary_min, description,
    created_at AS created, category, redirect_url, loaded_at
  FROM latest
),
-- One capture per posting and run, and those of them that start a version.
run_captures AS (
  SELECT * FROM raw_postings
  WHERE posting_id IS NOT NULL AND loaded_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY posting_id, loaded_at ORDER BY
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
),
edits AS (
  SELECT * FROM run_captures
  WINDOW w AS (PARTITION BY posting_id ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1
    OR salary_min IS DISTINCT FROM lag(salary_min) OVER w
    OR salary_max IS DISTINCT FROM lag(salary_max) OVER w
    OR description IS DISTINCT FROM lag(description) OVER w
),
-- The raw table, and its latest captures, after each buffered load has added its new captures.
loads AS (SELECT DISTINCT loaded_at AS load FROM postings_staging),
raw_after_loads AS (
  SELECT * FROM loads, raw_postings
  UNION ALL
  SELECT *
  FROM loads JOIN (FROM postings_staging ANTI JOIN raw_postings USING (posting_id, loaded_at))
    ON loaded_at <= load
),
latest_after_loads AS (
  SELECT * FROM raw_after_loads
  QUALIFY row_number() OVER (PARTITION BY load, posting_id ORDER BY loaded_at DESC,
    title, company, location, salary_min, salary_max, description, created, category, redirect_url) = 1
),
open_versions AS (SELECT * FROM snap_postings WHERE dbt_valid_to IS NULL),
newest_open AS (
  SELECT * FROM open_versions
  WHERE posting_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY dbt_valid_from DESC) = 1
),
facts AS (
  SELECT *,
    (salary_min + salary_max) / 2 AS midpoint,
    CASE WHEN salary_max >= 150000 THEN 'Senior' WHEN salary_max >= 120000 THEN 'Mid-Level'
      ELSE 'Junior' END AS experience_level
  FROM open_versions
  WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL
),
-- The history after a snapshot on 1 November 2026.
snapshotted AS (
  SELECT v.* REPLACE (
    CASE WHEN v.dbt_valid_to IS NULL AND s.posting_id IS NOT NULL AND NOT (
      v.salary_min IS NOT DISTINCT FROM s.salary_min
      AND v.salary_max IS NOT DISTINCT FROM s.salary_max
      AND v.description IS NOT DISTINCT FROM s.description)
    THEN TIMESTAMP '2026-11-01' ELSE v.dbt_valid_to END AS dbt_valid_to)
  FROM snap_postings v LEFT JOIN deduplicated s ON s.posting_id = v.posting_id
  UNION ALL
  SELECT md5(posting_id || '|2026-11-01 00:00:00'), *, TIMESTAMP '2026-11-01', TIMESTAMP '2026-11-01', NULL
  FROM deduplicated s
  WHERE posting_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM open_versions v
    WHERE v.posting_id = s.posting_id
      AND v.salary_min IS NOT DISTINCT FROM s.salary_min
      AND v.salary_max IS NOT DISTINCT FROM s.salary_max
      AND v.description IS NOT DISTINCT FROM s.description)
),
-- Distinct pages. `doc` is the body of a successful request if that is a JSON object.
parsed_pages AS (
  SELECT loaded_at, term, page, status,
    CASE WHEN status = 'ok' AND json_valid(body)
      THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
  FROM (SELECT DISTINCT * FROM api_pages)
),
counted_pages AS (
  SELECT *,
    CASE WHEN json_type(doc, '$.pagecount') IN ('BIGINT', 'UBIGINT')
      THEN CAST(doc ->> '$.pagecount' AS HUGEINT) ELSE 1 END AS pagecount,
    CAST(coalesce(json_array_length(doc, '$.results'), 0) AS BIGINT) AS result_count
  FROM parsed_pages
),
judged_pages AS (
  SELECT *, reached AND doc IS NOT NULL AS accepted
  FROM (
    SELECT *,
      page - 1 = count(CASE WHEN doc IS NOT NULL AND page >= 1 AND page < pagecount THEN 1 END) OVER (
        PARTITION BY loaded_at, term ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
      ) AS reached
    FROM counted_pages)
),
results AS (
  SELECT loaded_at, term, page, CAST(position AS INTEGER) AS position,
    d ->> '$.id' AS posting_id,
    d ->> '$.title' AS title,
    d ->> '$.company.display_name' AS company,
    d ->> '$.location.display_name' AS location,
    CASE WHEN json_type(d, '$.salary_min') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN CAST(d ->> '$.salary_min' AS DOUBLE) END AS salary_min,
    CASE WHEN json_type(d, '$.salary_max') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN CAST(d ->> '$.salary_max' AS DOUBLE) END AS salary_max,
    d ->> '$.description' AS description,
    d ->> '$.created' AS created,
    d ->> '$.category.label' AS category,
    d ->> '$.redirect_url' AS redirect_url
  FROM (
    SELECT loaded_at, term, page, unnest(docs) AS d, generate_subscripts(docs, 1) AS position
    FROM (SELECT *, json_extract(doc, '$.results[*]') AS docs FROM judged_pages WHERE accepted))
),
fetched AS (
  SELECT posting_id, title, company, location, salary_min, salary_max, description, created, category,
    redirect_url, loaded_at
  FROM results
),
-- The fetched rows that loading run by run would insert into an empty table, and into the raw table.
first_fetched AS (
  SELECT * FROM fetched
  QUALIFY posting_id IS NULL OR loaded_at = min(loaded_at) OVER (PARTITION BY posting_id)
),
inserted AS (SELECT * FROM first_fetched ANTI JOIN raw_postings USING (posting_id))
