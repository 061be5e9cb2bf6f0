WITH batches AS (
  SELECT *, loaded_at AS merged_at FROM fetched
  UNION ALL
  SELECT *, (SELECT min(loaded_at) FROM fetched) FROM postings_staging
)
SELECT * EXCLUDE (merged_at)
FROM batches ANTI JOIN raw_postings USING (posting_id)
WHERE merged_at IS NOT NULL
QUALIFY posting_id IS NULL OR merged_at = min(merged_at) OVER (PARTITION BY posting_id)
