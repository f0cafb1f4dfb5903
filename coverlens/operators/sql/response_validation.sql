-- Status-200 attempts that cannot be used as returned.
WITH a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, batch_no, attempt ORDER BY call_id) AS rn FROM service_calls)
  WHERE rn = 1 AND status = 200),
p AS (
  SELECT *,
    CASE
      WHEN body IS NULL OR NOT json_valid(body) THEN 'not_json'
      WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
      WHEN json_exists(body, '$.processed_data') AND json_type(body, '$.processed_data') = 'NULL' THEN 'null_items'
      WHEN json_exists(body, '$.processed_data') AND json_type(body, '$.processed_data') <> 'ARRAY' THEN 'not_array'
      WHEN coalesce(json_array_length(body, '$.processed_data'), 0) < n_titles THEN 'short'
      WHEN coalesce(json_array_length(body, '$.processed_data'), 0) > n_titles THEN 'long'
    END AS problem
  FROM a)
SELECT run_id, batch_no, attempt, call_id, problem, n_titles::INTEGER AS n_titles,
  CASE WHEN problem IN ('short', 'long') THEN coalesce(json_array_length(body, '$.processed_data'), 0) END::INTEGER
  AS n_returned
FROM p WHERE problem IS NOT NULL
