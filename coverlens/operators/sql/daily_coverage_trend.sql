-- Catalog coverage per day and cumulatively over the crawl period.
WITH cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries),
e AS (
  SELECT r.request_day AS day, e.run_id, coalesce(group0, '') AS group0, coalesce(group1, '') AS group1,
         coalesce(group2, '') AS group2
  FROM enriched_ads e JOIN crawl_runs r USING (run_id)),
dk AS (SELECT DISTINCT day, group0, group1, group2 FROM e SEMI JOIN cat USING (group0, group1, group2)),
days AS (
  SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM e)
SELECT d.day,
  (SELECT count(DISTINCT run_id) FROM e WHERE e.day = d.day) AS runs,
  (SELECT count(*) FROM dk WHERE dk.day = d.day) AS day_covered,
  (SELECT count(*) FROM (SELECT DISTINCT group0, group1, group2 FROM dk WHERE dk.day <= d.day)) AS cumulative_covered,
  CASE WHEN (SELECT count(*) FROM cat) = 0 THEN 0.0 ELSE printf('%.2f',
    (SELECT count(*) FROM (SELECT DISTINCT group0, group1, group2 FROM dk WHERE dk.day <= d.day))
    / (SELECT count(*) FROM cat) * 100)::DOUBLE END AS cumulative_percentage
FROM days d
