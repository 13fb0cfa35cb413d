-- Whole rows whose number of copies differs between the source and its copy.
WITH u AS (
    SELECT *, 1 AS in_src, 0 AS in_dst FROM app_logs
    UNION ALL BY NAME
    SELECT *, 0 AS in_src, 1 AS in_dst FROM app_logs_moved
),
g AS (
    SELECT log_id, logged_at, service, host, level, message, trace_id, latency_ms, attrs, cost_usd, log_date, sum(in_src) AS s, sum(in_dst) AS d
    FROM u
    GROUP BY log_id, logged_at, service, host, level, message, trace_id, latency_ms, attrs, cost_usd, log_date
)
SELECT log_id, logged_at, service, host, level, message, trace_id, latency_ms, attrs, cost_usd, log_date,
       CASE WHEN s > d THEN 'source_only' ELSE 'destination_only' END AS side,
       CAST(abs(s - d) AS BIGINT) AS copies
FROM g
WHERE s <> d
