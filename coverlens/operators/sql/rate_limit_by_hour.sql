-- Share of requests refused with 429 per UTC hour.
WITH req AS (SELECT DISTINCT ON (call_id) call_id, sent_at, status FROM service_calls)
SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status = 429) AS rate_limited,
       count(*) FILTER (WHERE status = 429) / count(*) AS share
FROM req GROUP BY ALL
