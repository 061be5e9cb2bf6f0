SELECT lookup_id, l.posting_id, as_of, dbt_scd_id, title, salary_min, salary_max, dbt_valid_from,
  dbt_valid_to
FROM posting_lookups l
LEFT JOIN snap_postings v ON v.posting_id = l.posting_id AND dbt_valid_from <= as_of
  AND as_of < coalesce(dbt_valid_to, TIMESTAMP 'infinity')
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY dbt_valid_from DESC) = 1
