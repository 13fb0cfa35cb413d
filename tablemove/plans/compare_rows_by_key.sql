-- Each log_id compared across the source and its copy after dropping exact repeats.
WITH s AS (SELECT DISTINCT log_id, logged_at, service, host, level, message, trace_id, latency_ms, attrs, cost_usd, log_date FROM app_logs),
d AS (SELECT DISTINCT log_id, logged_at, service, host, level, message, trace_id, latency_ms, attrs, cost_usd, log_date FROM app_logs_moved),
sc AS (SELECT log_id, count(*) AS n FROM s GROUP BY log_id),
dc AS (SELECT log_id, count(*) AS n FROM d GROUP BY log_id),
k AS (
    SELECT coalesce(sc.log_id, dc.log_id) AS log_id, sc.n AS sn, dc.n AS dn
    FROM sc FULL JOIN dc ON sc.log_id = dc.log_id
),
diffs AS (
    SELECT s.log_id,
           list_filter([
               CASE WHEN s.logged_at IS DISTINCT FROM d.logged_at THEN 'logged_at' END,
               CASE WHEN s.service IS DISTINCT FROM d.service THEN 'service' END,
               CASE WHEN s.host IS DISTINCT FROM d.host THEN 'host' END,
               CASE WHEN s.level IS DISTINCT FROM d.level THEN 'level' END,
               CASE WHEN s.message IS DISTINCT FROM d.message THEN 'message' END,
               CASE WHEN s.trace_id IS DISTINCT FROM d.trace_id THEN 'trace_id' END,
               CASE WHEN s.latency_ms IS DISTINCT FROM d.latency_ms THEN 'latency_ms' END,
               CASE WHEN s.attrs IS DISTINCT FROM d.attrs THEN 'attrs' END,
               CASE WHEN s.cost_usd IS DISTINCT FROM d.cost_usd THEN 'cost_usd' END,
               CASE WHEN s.log_date IS DISTINCT FROM d.log_date THEN 'log_date' END
           ], lambda c: c IS NOT NULL) AS changed
    FROM s JOIN d ON s.log_id = d.log_id
    WHERE s.log_id IN (SELECT log_id FROM k WHERE sn = 1 AND dn = 1)
)
SELECT k.log_id,
       CASE WHEN k.sn > 1 OR k.dn > 1 THEN 'duplicate_key'
            WHEN k.dn IS NULL THEN 'missing'
            WHEN k.sn IS NULL THEN 'extra'
            WHEN len(diffs.changed) = 0 THEN 'same'
            ELSE 'changed' END AS status,
       CASE WHEN k.sn = 1 AND k.dn = 1 AND len(diffs.changed) > 0 THEN diffs.changed
            ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM k LEFT JOIN diffs ON diffs.log_id = k.log_id
