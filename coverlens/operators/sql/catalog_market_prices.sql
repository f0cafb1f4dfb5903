-- For each catalog line, prices of the offers that share the most with it.
WITH lines AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
    coalesce(marka, '') AS marka, coalesce(model, '') AS model, coalesce(catalog_number, '') AS catalog_number
  FROM catalog_entries),
priced AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
    coalesce(marka, '') AS marka, coalesce(model, '') AS model, coalesce(catalog_number, '') AS catalog_number, ad_id,
    CASE WHEN regexp_full_match(replace(replace(price, ' ', ''), chr(160), ''), '[0-9]+₽?')
         THEN TRY_CAST(regexp_extract(replace(replace(price, ' ', ''), chr(160), ''), '^([0-9]+)', 1) AS BIGINT) END AS price_rub
  FROM enriched_ads),
fitting AS (
  SELECT l.*, o.ad_id, o.price_rub, 1 AS rank
  FROM lines l JOIN priced o ON l.catalog_number = o.catalog_number AND NOT regexp_full_match(l.catalog_number, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')
  UNION ALL
  SELECT l.*, o.ad_id, o.price_rub,
    CASE WHEN l.marka != o.marka OR regexp_full_match(l.marka, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 4
         WHEN l.model != o.model OR regexp_full_match(l.model, '[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*') THEN 3 ELSE 2 END
  FROM lines l JOIN priced o ON l.group0 = o.group0 AND l.group1 = o.group1 AND l.group2 = o.group2),
closest AS (
  SELECT *, min(rank) OVER (PARTITION BY group0, group1, group2, marka, model, catalog_number) AS best
  FROM fitting WHERE price_rub IS NOT NULL),
offers AS (
  SELECT DISTINCT group0, group1, group2, marka, model, catalog_number, best, ad_id, price_rub FROM closest WHERE rank = best),
summed AS (
  SELECT group0, group1, group2, marka, model, catalog_number, best, count(*) AS offers, min(price_rub) AS min_rub,
    quantile_disc(price_rub, 0.5) AS median_rub, max(price_rub) AS max_rub
  FROM offers GROUP BY ALL)
SELECT l.*, CASE best WHEN 1 THEN 'part_number' WHEN 2 THEN 'model' WHEN 3 THEN 'brand' WHEN 4 THEN 'combination' ELSE 'none' END AS level,
  coalesce(offers, 0) AS offers, min_rub, median_rub, max_rub
FROM lines l LEFT JOIN summed USING (group0, group1, group2, marka, model, catalog_number)
