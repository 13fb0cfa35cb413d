-- Rows, partitions and keys of every completed clone against its source.
WITH clones AS (
    SELECT destination, source FROM run_ledger WHERE status = 'completed' AND action = 'DEEP_CLONE'
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
),
all_rows(name, k, part, content) AS (
    SELECT table_full_name, row_key, partition_value, list_sort(list_transform(fields, lambda f: [f.key, f.value]))::VARCHAR[][]
    FROM table_rows WHERE table_full_name NOT IN ('hive_metastore.shared.app_logs', 'prod_main.shared.app_logs')
    UNION ALL SELECT 'hive_metastore.shared.app_logs', log_id, log_date::VARCHAR,
        [[logged_at::VARCHAR, service, host, level, message, trace_id, latency_ms::VARCHAR, attrs::VARCHAR, cost_usd::VARCHAR]] FROM app_logs
    UNION ALL SELECT 'prod_main.shared.app_logs', log_id, log_date::VARCHAR,
        [[logged_at::VARCHAR, service, host, level, message, trace_id, latency_ms::VARCHAR, attrs::VARCHAR, cost_usd::VARCHAR]] FROM app_logs_moved
),
both_sides AS (
    SELECT destination, k, part, content, 1 AS s, 0 AS d FROM clones JOIN all_rows ON name = source
    UNION ALL SELECT destination, k, part, content, 0, 1 FROM clones JOIN all_rows ON name = destination
),
counted AS (
    SELECT destination, k, part, content, sum(s) AS s, sum(d) AS d FROM both_sides GROUP BY ALL
),
parts AS (
    SELECT destination, part, sum(s) AS s, sum(d) AS d, bool_or(s <> d) AS differs FROM counted GROUP BY ALL
),
per_clone AS (
    SELECT destination, sum(s) AS s, sum(d) AS d, count(*) FILTER (differs) AS differing FROM parts GROUP BY ALL
),
keys AS (
    SELECT destination, k, bool_or(s > 0) AS in_s, bool_or(d > 0) AS in_d, bool_or((s > 0) <> (d > 0)) AS differs
    FROM counted GROUP BY ALL
),
key_counts AS (
    SELECT destination, count(*) FILTER (NOT in_d) AS missing, count(*) FILTER (NOT in_s) AS extra,
           count(*) FILTER (in_s AND in_d AND differs) AS changed
    FROM keys GROUP BY ALL
)
SELECT destination, source, coalesce(s, 0)::BIGINT AS source_rows, coalesce(d, 0)::BIGINT AS destination_rows,
       coalesce(differing, 0) AS differing_partitions, coalesce(missing, 0) AS missing_keys, coalesce(extra, 0) AS extra_keys,
       coalesce(changed, 0) AS changed_keys, coalesce(differing, 0) = 0 AS valid
FROM clones LEFT JOIN per_clone USING (destination) LEFT JOIN key_counts USING (destination)
