SELECT coalesce(s.posting_id, v.posting_id) AS posting_id,
  CASE WHEN v.posting_id IS NULL THEN 'new' WHEN s.posting_id IS NULL THEN 'absent'
    WHEN v.salary_min IS NOT DISTINCT FROM s.salary_min
      AND v.salary_max IS NOT DISTINCT FROM s.salary_max
      AND v.description IS NOT DISTINCT FROM s.description THEN 'unchanged'
    ELSE 'changed' END AS change_kind,
  CASE WHEN s.posting_id = v.posting_id THEN s.salary_min IS DISTINCT FROM v.salary_min END
    AS salary_min_changed,
  CASE WHEN s.posting_id = v.posting_id THEN s.salary_max IS DISTINCT FROM v.salary_max END
    AS salary_max_changed,
  CASE WHEN s.posting_id = v.posting_id THEN s.description IS DISTINCT FROM v.description END
    AS description_changed
FROM (SELECT * FROM latest WHERE posting_id IS NOT NULL) s
FULL JOIN newest_open v ON s.posting_id = v.posting_id
