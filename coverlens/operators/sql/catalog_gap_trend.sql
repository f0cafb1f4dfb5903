WITH weights AS (
  SELECT coalesce(group0, '') AS a, coalesce(group1, '') AS b, coalesce(group2, '') AS c, count(*) AS weight
  FROM catalog_entries GROUP BY ALL
), listed AS (
  SELECT DISTINCT request_day AS day, coalesce(group0, '') AS a, coalesce(group1, '') AS b, coalesce(group2, '') AS c
  FROM enriched_ads JOIN crawl_runs USING (run_id)
), days AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM listed
), marked AS (
  SELECT d.day, w.weight, l.day IS NULL AS missing, f.first_day IS NULL OR f.first_day > d.day AS still_open
  FROM days d CROSS JOIN weights w
  LEFT JOIN listed l ON l.day = d.day AND (l.a, l.b, l.c) = (w.a, w.b, w.c)
  LEFT JOIN (SELECT a, b, c, min(day) AS first_day FROM listed GROUP BY ALL) f ON (f.a, f.b, f.c) = (w.a, w.b, w.c)
)
SELECT d.day,
  count(*) FILTER (missing) AS day_missing,
  coalesce(sum(weight) FILTER (missing), 0)::BIGINT AS day_missing_weight,
  count(*) FILTER (still_open) AS open_missing,
  coalesce(sum(weight) FILTER (still_open), 0)::BIGINT AS open_missing_weight
FROM days d LEFT JOIN marked USING (day) GROUP BY d.day
