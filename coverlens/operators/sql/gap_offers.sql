-- Catalog titles in gaps, with the listings whose titles have all their words.
WITH catalog AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2, title FROM catalog_entries),
listed AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2, title, ad_id,
    list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS words
  FROM enriched_ads WHERE title IS NOT NULL),
gaps AS (
  SELECT *, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{N}]+')) AS words
  FROM catalog ANTI JOIN listed USING (group0, group1, group2) WHERE title IS NOT NULL),
fitting AS (
  SELECT DISTINCT g.group0, g.group1, g.group2, g.title, l.ad_id, l.group0 AS l0, l.group1 AS l1, l.group2 AS l2
  FROM gaps g JOIN listed l ON len(g.words) > 0 AND list_has_all(l.words, g.words)),
per_key AS (
  SELECT group0, group1, group2, title, l0, l1, l2, count(*) AS n FROM fitting GROUP BY ALL),
filed AS (
  SELECT *, row_number() OVER (PARTITION BY group0, group1, group2, title ORDER BY n DESC, l0, l1, l2) AS place FROM per_key)
SELECT f.group0, f.group1, f.group2, f.title, count(DISTINCT ad_id) AS ads,
  count(DISTINCT ad_id) FILTER (WHERE f.l0 = '' AND f.l1 = '' AND f.l2 = '') AS unclassified_ads,
  any_value(m.l0) AS listed_group0, any_value(m.l1) AS listed_group1, any_value(m.l2) AS listed_group2
FROM fitting f JOIN filed m
  ON m.place = 1 AND m.group0 = f.group0 AND m.group1 = f.group1 AND m.group2 = f.group2 AND m.title = f.title
GROUP BY f.group0, f.group1, f.group2, f.title
