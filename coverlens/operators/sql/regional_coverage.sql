-- Catalog combinations listed in each region.
WITH cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries),
total AS (SELECT count(*) AS t FROM cat),
regions AS (SELECT region, count(*) AS listing_rows FROM enriched_ads WHERE region IS NOT NULL GROUP BY region),
cov AS (
  SELECT e.region, count(*) AS c FROM (
    SELECT DISTINCT region, coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
    FROM enriched_ads WHERE region IS NOT NULL) e SEMI JOIN cat USING (group0, group1, group2)
  GROUP BY e.region)
SELECT r.region, r.listing_rows, coalesce(cov.c, 0) AS covered_combinations,
       CASE WHEN total.t = 0 THEN 0.0 ELSE printf('%.2f', coalesce(cov.c, 0) / total.t * 100)::DOUBLE END
       AS coverage_percentage
FROM regions r CROSS JOIN total LEFT JOIN cov USING (region)
