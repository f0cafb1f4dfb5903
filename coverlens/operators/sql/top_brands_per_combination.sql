-- The three most listed brands per listed key.
WITH counts AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
         marka, count(*) AS listings
  FROM enriched_ads WHERE marka IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group0, group1, group2 ORDER BY listings DESC, marka)::INTEGER AS rank
  FROM counts)
SELECT group0, group1, group2, rank, marka, listings FROM ranked WHERE rank <= 3
