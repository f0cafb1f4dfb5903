-- Attempts, titles, batches and statuses per run and outcome.
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_no, attempt ORDER BY call_id) AS rn FROM service_calls)
  WHERE rn = 1),
o AS (
  SELECT a.*,
    CASE
      WHEN status IS NULL THEN CASE WHEN error = 'timeout' THEN 'timeout' ELSE 'error' END
      WHEN status = 200 THEN CASE
        WHEN json_valid(body) AND json_type(body) = 'OBJECT'
             AND (NOT json_exists(body, '$.processed_data') OR json_type(body, '$.processed_data') = 'ARRAY')
        THEN 'ok' ELSE 'bad_body' END
      WHEN status = 401 THEN 'auth'
      WHEN status = 429 THEN 'rate_limit'
      WHEN status >= 500 THEN 'server'
      ELSE 'bad_status'
    END AS outcome
  FROM a)
SELECT run_id, outcome, count(*) AS attempts, sum(n_titles)::BIGINT AS titles, count(DISTINCT batch_no) AS batches,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []::INTEGER[]) AS statuses
FROM o GROUP BY run_id, outcome
