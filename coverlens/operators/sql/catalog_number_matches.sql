-- Catalog part numbers and whether the classifier returned them.
WITH cat AS (
  SELECT catalog_number, count(*) AS catalog_rows FROM catalog_entries
  WHERE catalog_number IS NOT NULL GROUP BY catalog_number),
lst AS (
  SELECT catalog_number, count(*) AS listing_rows, count(DISTINCT ad_id) AS ads FROM enriched_ads
  WHERE catalog_number IS NOT NULL GROUP BY catalog_number)
SELECT catalog_number, catalog_rows, coalesce(listing_rows, 0) AS listing_rows, coalesce(ads, 0) AS ads,
       coalesce(listing_rows, 0) > 0 AS matched
FROM cat LEFT JOIN lst USING (catalog_number)
