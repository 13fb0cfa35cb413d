-- Weekly reads of each migrated source and its copy, and the share already moved.
WITH access AS (
    SELECT * FROM access_log
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1
),
cat AS (
    SELECT *,
           catalog_name || '.' || schema_name || '.' || table_name AS full_name,
           list_contains(list_transform(properties, lambda p: p.key), 'migration.deprecated_by')
             OR coalesce(lower(comment) LIKE '%deprecated%', false) AS deprecated,
           list_filter(properties, lambda p: p.key = 'migration.deprecated_by')[1].value AS replacement
    FROM catalog_tables
),
named AS (
    SELECT *, lower(replace(regexp_replace(table_name, '^\s+|\s+$', '', 'g'), '`', '')) AS n
    FROM access
),
resolved AS (
    SELECT named.* EXCLUDE (n, table_name), cat.full_name, cat.table_id,
           lower(regexp_replace(principal, '^\s+|\s+$', '', 'g')) AS reader
    FROM named
    JOIN cat ON cat.full_name = CASE WHEN len(string_split(n, '.')) = 2 THEN 'hive_metastore.' || n ELSE n END
),
latest AS (
    SELECT source, destination FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA'
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
),
cut AS (
    SELECT source, min(end_time) AS cutover FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA' AND end_time IS NOT NULL
    GROUP BY source
),
roles AS (
    SELECT lower(l.source) AS name, l.source, l.destination, c.cutover, true AS is_source
    FROM latest l JOIN cut c ON c.source = l.source
    UNION ALL
    SELECT lower(l.destination), l.source, l.destination, c.cutover, false
    FROM latest l JOIN cut c ON c.source = l.source
),
counted AS (
    SELECT r.source, r.destination, r.cutover, date_trunc('week', a.event_time) AS week,
           count(*) FILTER (WHERE r.is_source) AS source_reads,
           count(*) FILTER (WHERE NOT r.is_source) AS copy_reads
    FROM resolved a JOIN roles r ON r.name = lower(a.full_name)
    WHERE a.action = 'SELECT'
    GROUP BY 1, 2, 3, 4
)
SELECT source, destination, CAST(week AS DATE) AS week, source_reads, copy_reads,
       copy_reads / (source_reads + copy_reads) AS moved_share,
       week >= date_trunc('week', cutover) AS after_cutover
FROM counted
