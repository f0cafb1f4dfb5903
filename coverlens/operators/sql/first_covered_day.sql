-- First and last crawl day and runs per catalog key.
WITH cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries),
e AS (
  SELECT r.request_day AS day, e.run_id, coalesce(group0, '') AS group0, coalesce(group1, '') AS group1,
         coalesce(group2, '') AS group2
  FROM enriched_ads e JOIN crawl_runs r USING (run_id))
SELECT cat.group0, cat.group1, cat.group2, min(e.day) AS first_day, max(e.day) AS last_day,
       count(DISTINCT e.run_id) AS runs
FROM cat LEFT JOIN e USING (group0, group1, group2)
GROUP BY ALL
