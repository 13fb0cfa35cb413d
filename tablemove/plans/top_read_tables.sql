-- The 100 most read tables (successful SELECTs), ranked.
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
, counts AS (
    SELECT full_name, count(*) AS reads, CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes_read
    FROM resolved
    WHERE action = 'SELECT' AND status = 'OK'
    GROUP BY full_name
)
SELECT CAST(row_number() OVER (ORDER BY reads DESC, full_name) AS INTEGER) AS rank,
       full_name, reads, bytes_read
FROM counts
QUALIFY rank <= 100
