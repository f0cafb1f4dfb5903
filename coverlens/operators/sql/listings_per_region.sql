-- Rows, distinct ads and brands per run and region.
SELECT run_id, region, count(*) AS rows, count(DISTINCT ad_id) AS ads, count(DISTINCT marka) AS brands
FROM enriched_ads GROUP BY run_id, region
