-- Newest run's classification per raw_item.
WITH e AS (
  SELECT e.*, r.started_at FROM enriched_ads e LEFT JOIN crawl_runs r USING (run_id) WHERE raw_item IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY raw_item ORDER BY started_at DESC NULLS LAST, run_id DESC,
    group0 NULLS FIRST, group1 NULLS FIRST, group2 NULLS FIRST, marka NULLS FIRST, model NULLS FIRST,
    catalog_number NULLS FIRST) AS rn
  FROM e)
SELECT raw_item, run_id, marka, model, catalog_number, group0, group1, group2 FROM ranked WHERE rn = 1
