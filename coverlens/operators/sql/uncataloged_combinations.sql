-- Listed keys that no catalog row has, with rows, distinct ads and runs.
WITH e AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2, ad_id, run_id
  FROM enriched_ads),
cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries)
SELECT group0, group1, group2, count(*) AS listing_rows, count(DISTINCT ad_id) AS ads, count(DISTINCT run_id) AS runs
FROM e ANTI JOIN cat USING (group0, group1, group2)
GROUP BY ALL
