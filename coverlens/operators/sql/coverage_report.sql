-- One-row coverage summary; percent rounded half-even on the exact double.
WITH cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries),
listed AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM enriched_ads),
counts AS (
  SELECT count(*) AS t, count(l.group0) AS c
  FROM cat LEFT JOIN listed l USING (group0, group1, group2))
SELECT t AS total_combinations, c AS covered_combinations, t - c AS missing_combinations,
       CASE WHEN t = 0 THEN 0.0 ELSE printf('%.2f', c / t * 100)::DOUBLE END AS coverage_percentage
FROM counts
