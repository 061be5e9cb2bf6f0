WITH phrases AS (
  SELECT dbt_scd_id, regexp_split_to_array(unnest(regexp_extract_all(
    lower(nfc_normalize(description)), '[\pL\pM\p{Nd}]+([ \t\r\n]+[\pL\pM\p{Nd}]+)*'
  )), '[ \t\r\n]+') AS words
  FROM open_versions
),
mentions AS (
  SELECT dbt_scd_id, unnest(words) AS keyword FROM phrases
  UNION
  SELECT dbt_scd_id, unnest(words[:-2]) || ' ' || unnest(words[2:]) FROM phrases
),
counted AS (
  SELECT category, keyword, count(*) AS postings, avg((salary_min + salary_max) / 2) AS avg_salary,
    sum(count(*)) OVER (PARTITION BY keyword) / (SELECT count(*) FROM open_versions) AS overall
  FROM mentions JOIN open_versions USING (dbt_scd_id)
  GROUP BY category, keyword
),
sizes AS (SELECT category AS sized, count(*) AS size FROM open_versions GROUP BY category)
SELECT category, keyword, postings, postings / size AS share, postings / size / overall AS lift,
  avg_salary
FROM counted JOIN sizes ON category IS NOT DISTINCT FROM sized
