SELECT * EXCLUDE (created_at) REPLACE (created_at AS created) FROM typed
