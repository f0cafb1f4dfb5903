-- Gap rows: missing keys with each distinct catalog (marka, model), by frequency.
WITH cat AS (
  SELECT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2, marka, model
  FROM catalog_entries),
listed AS (
  SELECT DISTINCT coalesce(group0, '') AS group0, coalesce(group1, '') AS group1, coalesce(group2, '') AS group2
  FROM enriched_ads),
freq AS (SELECT group0, group1, group2, count(*) AS frequency FROM cat GROUP BY ALL),
pairs AS (
  SELECT DISTINCT c.group0, c.group1, c.group2, c.marka, c.model
  FROM cat c ANTI JOIN listed l USING (group0, group1, group2))
SELECT p.group0, p.group1, p.group2, p.marka, p.model, 'отсутствует' AS reason, f.frequency
FROM pairs p JOIN freq f USING (group0, group1, group2)
ORDER BY frequency DESC, group0 NULLS FIRST, group1 NULLS FIRST, group2 NULLS FIRST, marka NULLS FIRST, model NULLS FIRST
