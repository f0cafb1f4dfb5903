-- Catalog five-part keys without listings, and whether the three-part key is covered.
WITH cat AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
         coalesce(marka, '') AS marka, coalesce(model, '') AS model, count(*) AS frequency
  FROM catalog_entries GROUP BY ALL),
e5 AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
         coalesce(marka, '') AS marka, coalesce(model, '') AS model
  FROM enriched_ads),
e3 AS (SELECT DISTINCT group0, group1, group2 FROM e5)
SELECT c.*, EXISTS (SELECT 1 FROM e3 WHERE e3.group0 = c.group0 AND e3.group1 = c.group1 AND e3.group2 = c.group2)
       AS category_covered
FROM cat c ANTI JOIN e5 USING (group0, group1, group2, marka, model)
