-- Each logged batch's settlement from its highest attempt.
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_no, attempt ORDER BY call_id) AS rn FROM service_calls)
  WHERE rn = 1),
o AS (
  SELECT a.*, r.max_attempts,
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
  FROM a LEFT JOIN crawl_runs r USING (run_id)),
k AS (
  SELECT o.*, CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(body, '$.processed_data'), 0) ELSE 0 END AS k,
         count(*) OVER (PARTITION BY run_id, batch_no) AS attempts,
         row_number() OVER (PARTITION BY run_id, batch_no ORDER BY attempt DESC) AS top
  FROM o)
SELECT run_id, batch_no, attempts::INTEGER AS attempts, outcome AS last_outcome,
  CASE
    WHEN outcome = 'ok' THEN 'enriched'
    WHEN outcome IN ('bad_body', 'bad_status', 'error') THEN 'dropped'
    WHEN outcome = 'auth' THEN 'aborted'
    WHEN outcome IN ('rate_limit', 'server', 'timeout') AND attempt = max_attempts - 1 THEN 'exhausted'
    ELSE 'pending'
  END AS final,
  n_titles::INTEGER AS n_titles, k::INTEGER AS n_returned
FROM k WHERE top = 1
