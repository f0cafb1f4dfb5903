-- Distinct export rows with their copy counts.
SELECT run_id, ad_id, title, url, region, price, raw_item, day, marka, model, catalog_number,
       group0, group1, group2, group3, group4, clear_item, extra, count(*) AS copies
FROM enriched_ads GROUP BY ALL
