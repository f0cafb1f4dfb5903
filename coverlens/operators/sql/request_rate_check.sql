-- Requests per run and the busiest calendar second.
WITH req AS (SELECT DISTINCT ON (call_id) call_id, run_id, sent_at FROM service_calls),
ps AS (SELECT run_id, date_trunc('second', sent_at AT TIME ZONE 'UTC') AS s, count(*) AS n FROM req GROUP BY ALL)
SELECT run_id, count(*) AS requests, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       (SELECT max(n) FROM ps WHERE ps.run_id = req.run_id) AS max_per_second,
       (SELECT max(n) FROM ps WHERE ps.run_id = req.run_id) > 5 AS over_limit
FROM req GROUP BY run_id
