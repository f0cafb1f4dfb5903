-- Hierarchy values under two or more parents.
WITH c AS (
  SELECT coalesce(group0, '') AS g0, coalesce(group1, '') AS g1, coalesce(group2, '') AS g2 FROM catalog_entries),
edges AS (
  SELECT 1 AS level, g1 AS child, g0 AS parent FROM c
  UNION ALL
  SELECT 2, g2, g0 || ' > ' || g1 FROM c)
SELECT level::INTEGER AS level, child, list_sort(list(DISTINCT parent)) AS parents, count(*) AS rows
FROM edges WHERE child <> ''
GROUP BY level, child
HAVING count(DISTINCT parent) >= 2
