-- Coverage per hierarchy level and prefix, with whether any listing shares the prefix.
WITH cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries),
listed AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM enriched_ads),
marked AS (
  SELECT cat.*, (l.group0 IS NOT NULL) AS covered FROM cat LEFT JOIN listed l USING (group0, group1, group2)),
levels AS (
  SELECT 0 AS level, NULL AS group0, NULL AS group1, NULL AS group2, count(*) AS total_combinations,
         count(*) FILTER (WHERE covered) AS covered_combinations FROM marked
  UNION ALL
  SELECT 1, group0, NULL, NULL, count(*), count(*) FILTER (WHERE covered) FROM marked GROUP BY group0
  UNION ALL
  SELECT 2, group0, group1, NULL, count(*), count(*) FILTER (WHERE covered) FROM marked GROUP BY group0, group1
  UNION ALL
  SELECT 3, group0, group1, group2, count(*), count(*) FILTER (WHERE covered) FROM marked GROUP BY ALL)
SELECT level::INTEGER AS level, group0, group1, group2, total_combinations, covered_combinations,
  CASE level
    WHEN 0 THEN EXISTS (SELECT 1 FROM listed)
    WHEN 1 THEN EXISTS (SELECT 1 FROM listed l WHERE l.group0 = levels.group0)
    WHEN 2 THEN EXISTS (SELECT 1 FROM listed l WHERE l.group0 = levels.group0 AND l.group1 = levels.group1)
    ELSE EXISTS (SELECT 1 FROM listed l WHERE l.group0 = levels.group0 AND l.group1 = levels.group1
                 AND l.group2 = levels.group2)
  END AS prefix_listed
FROM levels
