WITH RECURSIVE links AS (
  SELECT DISTINCT posting_id AS one, min(posting_id) OVER (PARTITION BY company, title, description) AS other
  FROM raw_postings
  WHERE posting_id IS NOT NULL AND company <> '' AND title <> '' AND description <> ''
),
neighbours AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
ids AS (
  SELECT posting_id, min(loaded_at) AS first_seen FROM raw_postings WHERE posting_id IS NOT NULL GROUP BY 1
),
-- Each id that has no smaller neighbour spreads through its group.
reach (posting_id, origin) AS (
  SELECT posting_id, posting_id FROM ids ANTI JOIN neighbours ON one = posting_id AND other < one
  UNION
  SELECT other, origin FROM reach JOIN neighbours ON one = posting_id WHERE other > origin
)
SELECT posting_id, group_id, count(*) OVER w AS group_size, min(first_seen) OVER w AS group_first_seen
FROM (SELECT posting_id, min(origin) AS group_id FROM reach GROUP BY 1) JOIN ids USING (posting_id)
WINDOW w AS (PARTITION BY group_id)
