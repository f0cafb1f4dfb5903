-- Supply depth of every catalog key, zero for gaps.
WITH cat AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
         count(*) AS catalog_rows
  FROM catalog_entries GROUP BY ALL),
e AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
         count(*) AS listing_rows, count(DISTINCT ad_id) AS ads, count(DISTINCT run_id) AS runs
  FROM enriched_ads GROUP BY ALL)
SELECT group0, group1, group2, catalog_rows, coalesce(listing_rows, 0) AS listing_rows,
       coalesce(ads, 0) AS ads, coalesce(runs, 0) AS runs
FROM cat LEFT JOIN e USING (group0, group1, group2)
