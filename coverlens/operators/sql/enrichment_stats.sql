-- Per-run service counters from the attempt log, one attempt per (run_id, batch_no, attempt).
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
  SELECT o.*, CASE WHEN outcome = 'ok' THEN coalesce(json_array_length(body, '$.processed_data'), 0) ELSE 0 END AS k
  FROM o)
SELECT run_id,
  sum(n_titles)::BIGINT AS total_sent,
  sum(k)::BIGINT AS total_success,
  coalesce(sum(n_titles) FILTER (WHERE outcome IN ('rate_limit', 'server', 'timeout') AND attempt = max_attempts - 1), 0)::BIGINT AS total_failed,
  count(*) FILTER (WHERE outcome = 'rate_limit') AS rate_limit_hits,
  coalesce(sum(n_titles) FILTER (WHERE outcome = 'timeout'), 0)::BIGINT AS timeout_errors,
  (count(*) FILTER (WHERE outcome = 'bad_body')
   + coalesce(sum(n_titles) FILTER (WHERE outcome IN ('auth', 'bad_status', 'error')), 0))::BIGINT AS other_errors,
  (count(*) FILTER (WHERE outcome IN ('rate_limit', 'server'))
   + count(*) FILTER (WHERE outcome = 'timeout' AND attempt < max_attempts - 1))::BIGINT AS retry_count,
  CASE WHEN sum(n_titles) = 0 THEN 0.0 ELSE sum(k) / sum(n_titles) * 100 END AS success_rate
FROM k GROUP BY run_id
