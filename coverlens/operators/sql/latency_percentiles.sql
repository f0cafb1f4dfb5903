-- Nearest-rank median and 95th percentile, and maximum latency per run.
WITH req AS (SELECT DISTINCT ON (call_id) call_id, run_id, latency_ms FROM service_calls),
r AS (SELECT run_id, latency_ms, row_number() OVER (PARTITION BY run_id ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY run_id) AS n FROM req)
SELECT run_id, max(n) AS requests,
       min(latency_ms) FILTER (WHERE rn * 100 >= n * 50)::INTEGER AS p50_ms,
       min(latency_ms) FILTER (WHERE rn * 100 >= n * 95)::INTEGER AS p95_ms,
       max(latency_ms)::INTEGER AS max_ms
FROM r GROUP BY run_id
