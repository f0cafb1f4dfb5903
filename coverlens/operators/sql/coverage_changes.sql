-- Catalog keys gained or lost between consecutive crawl days.
WITH cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries),
e AS (
  SELECT r.request_day AS day, coalesce(group0, '') AS group0, coalesce(group1, '') AS group1,
         coalesce(group2, '') AS group2
  FROM enriched_ads e JOIN crawl_runs r USING (run_id)),
dk AS (SELECT DISTINCT day, group0, group1, group2 FROM e SEMI JOIN cat USING (group0, group1, group2)),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS previous_day FROM (SELECT DISTINCT day FROM e)),
pairs AS (SELECT * FROM days WHERE previous_day IS NOT NULL)
SELECT p.day, p.previous_day, t.group0, t.group1, t.group2, 'gained' AS change
FROM pairs p JOIN dk t ON t.day = p.day
WHERE NOT EXISTS (SELECT 1 FROM dk y WHERE y.day = p.previous_day AND y.group0 = t.group0 AND y.group1 = t.group1
                  AND y.group2 = t.group2)
UNION ALL
SELECT p.day, p.previous_day, y.group0, y.group1, y.group2, 'lost'
FROM pairs p JOIN dk y ON y.day = p.previous_day
WHERE NOT EXISTS (SELECT 1 FROM dk t WHERE t.day = p.day AND y.group0 = t.group0 AND y.group1 = t.group1
                  AND y.group2 = t.group2)
