-- Reads per table and the schema version the table had at read time.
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
events AS (
    SELECT * FROM catalog_events
    QUALIFY row_number() OVER (PARTITION BY event_id) = 1
),
timeline AS (
    SELECT table_id, event_time AS t, 0 AS kind, event_id AS ord, schema_version, NULL AS full_name
    FROM events
    UNION ALL
    SELECT table_id, event_time, 1, request_id, NULL, full_name
    FROM resolved WHERE action = 'SELECT'
),
versioned AS (
    SELECT *,
           last_value(schema_version IGNORE NULLS) OVER (
               PARTITION BY table_id ORDER BY t, kind, ord
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version_then
    FROM timeline
)
SELECT full_name, CAST(coalesce(version_then, 1) AS INTEGER) AS schema_version,
       count(*) AS reads, min(t) AS first_read, max(t) AS last_read
FROM versioned
WHERE kind = 1
GROUP BY 1, 2
