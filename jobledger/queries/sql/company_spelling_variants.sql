WITH names AS (
  SELECT company, count(DISTINCT posting_id) AS postings,
    trim(regexp_replace(lower(nfc_normalize(company)), '[ \t\r\n]+', ' ', 'g'), ' ') AS form
  FROM raw_postings
  GROUP BY company
)
SELECT company,
  first_value(company) OVER (PARTITION BY form ORDER BY postings DESC, company) AS preferred_company,
  postings, count(*) OVER (PARTITION BY form) AS spellings
FROM names
WHERE form <> ''
QUALIFY spellings > 1
