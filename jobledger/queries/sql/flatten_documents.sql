SELECT id AS posting_id, title, company.display_name AS company, location.display_name AS location,
  salary_min, salary_max, description, created, category.label AS category, redirect_url,
  TIMESTAMP '2026-10-28' AS loaded_at
FROM posting_documents
