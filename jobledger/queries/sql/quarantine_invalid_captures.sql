SELECT * FROM (
  SELECT * EXCLUDE (created_at), concat_ws(',',
    CASE WHEN posting_id IS NULL THEN 'null_posting_id' END,
    CASE WHEN title IS NULL THEN 'null_title' END,
    CASE WHEN loaded_at IS NULL THEN 'null_loaded_at' END,
    CASE WHEN created IS NOT NULL AND created_at IS NULL THEN 'bad_created' END) AS reasons
  FROM typed)
WHERE reasons <> ''
