-- Catalog keys missing in each listed region.
WITH freq AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
         count(*) AS frequency
  FROM catalog_entries GROUP BY ALL),
e AS (
  SELECT region, coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM enriched_ads),
regions AS (SELECT DISTINCT region FROM e WHERE region IS NOT NULL)
SELECT r.region, f.group0, f.group1, f.group2, f.frequency,
       EXISTS (SELECT 1 FROM e WHERE e.group0 = f.group0 AND e.group1 = f.group1 AND e.group2 = f.group2
               AND (e.region IS NULL OR e.region <> r.region)) AS listed_elsewhere
FROM regions r CROSS JOIN freq f
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.region = r.region AND e.group0 = f.group0 AND e.group1 = f.group1
                  AND e.group2 = f.group2)
