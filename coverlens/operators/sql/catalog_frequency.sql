-- Catalog rows per key, repeated rows included.
SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
       count(*) AS frequency
FROM catalog_entries
GROUP BY ALL
