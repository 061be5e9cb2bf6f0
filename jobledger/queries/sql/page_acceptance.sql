SELECT loaded_at, term, page,
  CASE WHEN NOT reached THEN 'unreached' WHEN status <> 'ok' THEN 'request_failed'
    WHEN doc IS NULL THEN 'bad_body' ELSE 'accepted' END AS outcome,
  CASE WHEN accepted THEN result_count END AS result_count
FROM judged_pages
