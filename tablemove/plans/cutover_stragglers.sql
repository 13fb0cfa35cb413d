-- Readers still touching a source after its first completed migration.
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
)
, cut AS (
    SELECT source, destination, end_time AS cutover
    FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA' AND end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY end_time, attempt_id) = 1
)
SELECT c.source, r.reader, c.destination,
       count(*) AS accesses, max(r.event_time) AS last_access
FROM resolved r
JOIN cut c ON r.full_name = c.source
WHERE r.event_time > c.cutover
GROUP BY c.source, r.reader, c.destination
