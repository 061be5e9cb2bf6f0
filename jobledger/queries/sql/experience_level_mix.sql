SELECT category,
  count(*) FILTER (experience_level = 'Junior') AS junior_count,
  count(*) FILTER (experience_level = 'Mid-Level') AS mid_count,
  count(*) FILTER (experience_level = 'Senior') AS senior_count,
  count(*) FILTER (experience_level = 'Senior') / count(*) AS senior_share,
  median(midpoint) FILTER (experience_level = 'Junior') AS junior_median,
  median(midpoint) FILTER (experience_level = 'Mid-Level') AS mid_median,
  median(midpoint) FILTER (experience_level = 'Senior') AS senior_median
FROM facts
GROUP BY category
