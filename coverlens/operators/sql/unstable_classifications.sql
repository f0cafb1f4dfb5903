-- Ads carrying two or more distinct keys.
WITH e AS (
  SELECT ad_id, run_id, coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM enriched_ads),
pk AS (SELECT ad_id, group0, group1, group2, count(*) AS n FROM e GROUP BY ALL),
pa AS (SELECT ad_id, count(*) AS keys, sum(n) AS rows, max(n) AS top_key_rows FROM pk GROUP BY ad_id),
r AS (SELECT ad_id, count(DISTINCT run_id) AS runs FROM e GROUP BY ad_id)
SELECT ad_id, keys, rows::BIGINT AS rows, runs, top_key_rows FROM pa JOIN r USING (ad_id) WHERE keys >= 2
