-- A repeatable sample of 1000 source keys looked up in the copy.
WITH keys AS (
    SELECT log_id FROM (SELECT DISTINCT log_id FROM app_logs)
    ORDER BY md5(CAST(log_id AS VARCHAR)), log_id
    LIMIT 1000
),
ss AS (SELECT DISTINCT log_id, logged_at, service, host, level, message, trace_id, latency_ms, attrs, cost_usd, log_date FROM app_logs WHERE log_id IN (SELECT log_id FROM keys)),
dd AS (SELECT DISTINCT log_id, logged_at, service, host, level, message, trace_id, latency_ms, attrs, cost_usd, log_date FROM app_logs_moved WHERE log_id IN (SELECT log_id FROM keys)),
matched AS (
    SELECT DISTINCT ss.log_id
    FROM ss JOIN dd ON ss.log_id = dd.log_id
     AND ss.logged_at IS NOT DISTINCT FROM dd.logged_at AND ss.service IS NOT DISTINCT FROM dd.service
     AND ss.host IS NOT DISTINCT FROM dd.host AND ss.level IS NOT DISTINCT FROM dd.level
     AND ss.message IS NOT DISTINCT FROM dd.message AND ss.trace_id IS NOT DISTINCT FROM dd.trace_id
     AND ss.latency_ms IS NOT DISTINCT FROM dd.latency_ms AND ss.attrs IS NOT DISTINCT FROM dd.attrs
     AND ss.cost_usd IS NOT DISTINCT FROM dd.cost_usd AND ss.log_date IS NOT DISTINCT FROM dd.log_date
),
fs AS (
    SELECT * FROM ss
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY logged_at NULLS FIRST, service NULLS FIRST,
        host NULLS FIRST, level NULLS FIRST, message NULLS FIRST, trace_id NULLS FIRST, latency_ms NULLS FIRST,
        attrs NULLS FIRST, cost_usd NULLS FIRST, log_date NULLS FIRST) = 1
),
fd AS (
    SELECT * FROM dd
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY logged_at NULLS FIRST, service NULLS FIRST,
        host NULLS FIRST, level NULLS FIRST, message NULLS FIRST, trace_id NULLS FIRST, latency_ms NULLS FIRST,
        attrs NULLS FIRST, cost_usd NULLS FIRST, log_date NULLS FIRST) = 1
),
j AS (
    SELECT k.log_id,
           CASE WHEN fd.log_id IS NULL THEN 'missing' WHEN m.log_id IS NOT NULL THEN 'same' ELSE 'changed' END AS status,
           list_filter([
               CASE WHEN fs.logged_at IS DISTINCT FROM fd.logged_at THEN 'logged_at' END,
               CASE WHEN fs.service IS DISTINCT FROM fd.service THEN 'service' END,
               CASE WHEN fs.host IS DISTINCT FROM fd.host THEN 'host' END,
               CASE WHEN fs.level IS DISTINCT FROM fd.level THEN 'level' END,
               CASE WHEN fs.message IS DISTINCT FROM fd.message THEN 'message' END,
               CASE WHEN fs.trace_id IS DISTINCT FROM fd.trace_id THEN 'trace_id' END,
               CASE WHEN fs.latency_ms IS DISTINCT FROM fd.latency_ms THEN 'latency_ms' END,
               CASE WHEN fs.attrs IS DISTINCT FROM fd.attrs THEN 'attrs' END,
               CASE WHEN fs.cost_usd IS DISTINCT FROM fd.cost_usd THEN 'cost_usd' END,
               CASE WHEN fs.log_date IS DISTINCT FROM fd.log_date THEN 'log_date' END
           ], lambda c: c IS NOT NULL) AS diffs
    FROM keys k
    LEFT JOIN fs ON fs.log_id = k.log_id
    LEFT JOIN fd ON fd.log_id = k.log_id
    LEFT JOIN matched m ON m.log_id = k.log_id
)
SELECT log_id, status,
       CASE WHEN status = 'changed' THEN diffs ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM j
