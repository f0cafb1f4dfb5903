-- Catalog lines occurring at least twice (nulls equal).
SELECT title, marka, model, catalog_number, group0, group1, group2, group3, group4, count(*) AS copies
FROM catalog_entries GROUP BY ALL HAVING count(*) >= 2
