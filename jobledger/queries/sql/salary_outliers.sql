SELECT *, CASE WHEN midpoint < q1 THEN 'low' ELSE 'high' END AS side
FROM (
  SELECT dbt_scd_id, posting_id, category, midpoint,
    quantile_cont(midpoint, 0.25) OVER (PARTITION BY category) AS q1,
    quantile_cont(midpoint, 0.75) OVER (PARTITION BY category) AS q3
  FROM facts)
WHERE midpoint < q1 - 1.5 * (q3 - q1) OR midpoint > q3 + 1.5 * (q3 - q1)
