SELECT loaded_at, count(*) AS buffered_rows, count(known_id) AS dropped_rows,
  count(DISTINCT known_id) FILTER (new_pay) AS salary_edits,
  count(DISTINCT known_id) FILTER (new_text) AS description_edits,
  count(DISTINCT known_id) FILTER (new_pay OR new_text) AS edited_postings
FROM (
  SELECT b.loaded_at, s.posting_id AS known_id,
    b.salary_min IS DISTINCT FROM s.salary_min OR b.salary_max IS DISTINCT FROM s.salary_max AS new_pay,
    b.description IS DISTINCT FROM s.description AS new_text
  FROM postings_staging b LEFT JOIN latest s ON s.posting_id = b.posting_id)
GROUP BY loaded_at
