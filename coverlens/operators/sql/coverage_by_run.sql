-- Catalog coverage of each exported run.
WITH cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries),
total AS (SELECT count(*) AS t FROM cat),
runs AS (SELECT run_id, count(*) AS rows FROM enriched_ads GROUP BY run_id),
cov AS (
  SELECT e.run_id, count(*) AS c FROM (
    SELECT DISTINCT run_id, coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
    FROM enriched_ads) e SEMI JOIN cat USING (group0, group1, group2)
  GROUP BY e.run_id)
SELECT r.run_id, r.rows, total.t AS total_combinations, coalesce(cov.c, 0) AS covered_combinations,
       CASE WHEN total.t = 0 THEN 0.0 ELSE printf('%.2f', coalesce(cov.c, 0) / total.t * 100)::DOUBLE END
       AS coverage_percentage
FROM runs r CROSS JOIN total LEFT JOIN cov USING (run_id)
