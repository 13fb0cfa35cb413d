-- Read durations on each source before its cutover and on its copy afterwards.
WITH access AS (
    SELECT *, lower(replace(regexp_replace(table_name, '^\s+|\s+$', '', 'g'), '`', '')) AS n
    FROM access_log
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1
),
named AS (
    SELECT *, CASE WHEN len(string_split(n, '.')) = 2 THEN 'hive_metastore.' || n ELSE n END AS used_name,
           lower(regexp_replace(principal, '^\s+|\s+$', '', 'g')) AS reader
    FROM access
),
cut AS (
    SELECT destination, source, end_time AS cutover
    FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA' AND end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY end_time, attempt_id) = 1
),
reads AS (SELECT * FROM named WHERE action = 'SELECT' AND status = 'OK' AND duration_ms IS NOT NULL),
before AS (
    SELECT destination, source, count(*) AS reads_before,
           quantile_disc(duration_ms, 0.5) AS p50_before, quantile_disc(duration_ms, 0.95) AS p95_before
    FROM cut JOIN reads ON used_name = source AND event_time < cutover GROUP BY ALL
),
after AS (
    SELECT destination, count(*) AS reads_after,
           quantile_disc(duration_ms, 0.5) AS p50_after, quantile_disc(duration_ms, 0.95) AS p95_after
    FROM cut JOIN reads ON used_name = destination AND event_time >= cutover GROUP BY ALL
)
SELECT destination, source, reads_before, reads_after, p50_before, p50_after, p95_before, p95_after,
       p50_after / nullif(p50_before, 0) AS slowdown
FROM before JOIN after USING (destination)
