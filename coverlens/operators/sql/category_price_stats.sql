-- Count, extremes, lower median and mean of parsed prices per listed key.
WITH p AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2,
    CASE WHEN regexp_full_match(replace(replace(price, ' ', ''), chr(160), ''), '[0-9]+₽?')
         THEN TRY_CAST(regexp_extract(replace(replace(price, ' ', ''), chr(160), ''), '^([0-9]+)', 1) AS BIGINT) END
    AS v
  FROM enriched_ads),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group0, group1, group2 ORDER BY v) AS rn,
         count(*) OVER (PARTITION BY group0, group1, group2) AS n
  FROM p WHERE v IS NOT NULL)
SELECT group0, group1, group2, count(*) AS n, min(v) AS min_rub,
       min(v) FILTER (WHERE rn * 2 >= n) AS median_rub, avg(v)::DOUBLE AS mean_rub, max(v) AS max_rub
FROM ranked GROUP BY ALL
