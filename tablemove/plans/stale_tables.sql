-- Source tables with no access since 2026-04-01 UTC.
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
SELECT c.full_name, c.table_type,
       max(r.event_time) AS last_access,
       count(r.request_id) AS accesses
FROM cat c
LEFT JOIN resolved r ON r.full_name = c.full_name
WHERE c.catalog_name = 'hive_metastore'
GROUP BY c.full_name, c.table_type
HAVING NOT coalesce(bool_or(r.event_time >= TIMESTAMPTZ '2026-04-01 00:00:00+00'), false)
