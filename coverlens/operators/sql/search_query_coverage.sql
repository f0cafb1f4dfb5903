-- Catalog coverage per search query and keys only that query covers.
WITH cat AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM catalog_entries),
e AS (
  SELECT r.search_query, e.run_id, coalesce(group0, '') AS group0, coalesce(group1, '') AS group1,
         coalesce(group2, '') AS group2
  FROM enriched_ads e JOIN crawl_runs r USING (run_id)),
qk AS (SELECT DISTINCT search_query, group0, group1, group2 FROM e SEMI JOIN cat USING (group0, group1, group2)),
kq AS (SELECT group0, group1, group2, count(*) AS n FROM qk GROUP BY ALL),
runs AS (SELECT search_query, count(DISTINCT run_id) AS runs FROM e GROUP BY search_query),
cov AS (
  SELECT search_query, count(*) AS c, count(*) FILTER (WHERE n = 1) AS u
  FROM qk JOIN kq USING (group0, group1, group2) GROUP BY search_query)
SELECT runs.search_query, runs.runs, coalesce(c, 0) AS covered_combinations, coalesce(u, 0) AS unique_combinations
FROM runs LEFT JOIN cov USING (search_query)
