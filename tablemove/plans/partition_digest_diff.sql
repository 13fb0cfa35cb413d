-- Partitions whose multiset of whole rows differs between the source and its copy.
WITH u AS (
    SELECT *, 1 AS in_src, 0 AS in_dst FROM app_logs
    UNION ALL BY NAME
    SELECT *, 0 AS in_src, 1 AS in_dst FROM app_logs_moved
),
g AS (
    SELECT log_date, sum(in_src) AS s, sum(in_dst) AS d
    FROM u
    GROUP BY log_id, logged_at, service, host, level, message, trace_id, latency_ms, attrs, cost_usd, log_date
)
SELECT log_date,
       CAST(sum(s) AS BIGINT) AS source_rows,
       CAST(sum(d) AS BIGINT) AS destination_rows,
       CAST(sum(abs(s - d)) AS BIGINT) AS differing_rows
FROM g
GROUP BY log_date
HAVING sum(abs(s - d)) > 0
