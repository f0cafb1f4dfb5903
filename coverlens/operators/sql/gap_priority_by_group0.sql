-- Missing combinations per top-level group and their catalog weight.
WITH freq AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
         count(*) AS frequency
  FROM catalog_entries GROUP BY ALL),
listed AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM enriched_ads),
g AS (
  SELECT group0, count(*) AS missing_combinations, sum(frequency)::BIGINT AS missing_catalog_rows
  FROM freq ANTI JOIN listed USING (group0, group1, group2) GROUP BY group0)
SELECT group0, missing_combinations, missing_catalog_rows,
       missing_catalog_rows / sum(missing_catalog_rows) OVER () AS weight_share
FROM g
