WITH sent AS (
  SELECT DISTINCT ON (call_id) call_id, run_id, batch_no, attempt, sent_at, status, error, latency_ms FROM service_calls
), told AS (
  SELECT s.*, r.max_attempts AS m, r.pause_ms, r.finished_at,
    coalesce(status = 429 OR status >= 500 OR error = 'timeout', false) AS retryable,
    coalesce(status = 401, false) AS refused
  FROM sent s LEFT JOIN crawl_runs r USING (run_id)
), seen AS (
  SELECT *,
    coalesce(bool_or(refused) OVER earlier, false) AS after_auth,
    coalesce(bool_or(NOT refused AND NOT retryable) OVER earlier_in_batch, false) AS after_settled,
    bool_or(NOT refused AND NOT retryable) OVER (PARTITION BY run_id, batch_no) AS settled,
    row_number() OVER (PARTITION BY run_id, batch_no ORDER BY sent_at DESC, call_id DESC) = 1 AS last,
    lag(epoch_us(sent_at) + 1000 * (latency_ms + CASE
      WHEN status = 429 THEN 1000 * 2 ** (attempt + 1)
      WHEN status >= 500 OR (error = 'timeout' AND attempt < m - 1) THEN 1000 ELSE 0 END)) OVER run AS free_at,
    lag(batch_no) OVER run AS previous_batch
  FROM told
  WINDOW run AS (PARTITION BY run_id ORDER BY sent_at, call_id),
    earlier AS (PARTITION BY run_id ORDER BY sent_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    earlier_in_batch AS (PARTITION BY run_id, batch_no ORDER BY sent_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), judged AS (
  SELECT *, unnest([
    CASE WHEN after_auth THEN 'after_auth' END,
    CASE WHEN after_settled THEN 'after_settled' END,
    CASE WHEN attempt >= m THEN 'over_attempts' END,
    CASE WHEN retryable AND attempt < m - 1 AND last AND NOT settled AND finished_at IS NOT NULL THEN 'gave_up' END,
    CASE WHEN epoch_us(sent_at) < free_at + CASE WHEN previous_batch <> batch_no THEN 1000 * pause_ms ELSE 0 END THEN 'too_early' END
  ]) AS rule FROM seen
)
SELECT call_id, rule, run_id, batch_no, attempt FROM judged WHERE rule IS NOT NULL
