SELECT DISTINCT b.posting_id, b.salary_min, b.salary_max, v.salary_min AS old_salary_min,
  v.salary_max AS old_salary_max, v.company
FROM postings_staging b JOIN newest_open v ON v.posting_id = b.posting_id
WHERE b.salary_min IS DISTINCT FROM v.salary_min OR b.salary_max IS DISTINCT FROM v.salary_max
