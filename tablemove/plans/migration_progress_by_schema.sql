-- Tables, migrated tables and share done per source schema.
WITH files AS (SELECT DISTINCT * FROM data_files),
cat AS (
    SELECT *,
           catalog_name || '.' || schema_name || '.' || table_name AS full_name,
           regexp_replace(location, '/$', '') AS loc
    FROM catalog_tables
),
member AS (
    SELECT c.table_id, c.full_name, c.loc, f.*,
           NOT list_bool_or(list_transform(string_split(f.file_path, '/'), lambda p: starts_with(p, '_'))) AS is_data
    FROM cat c
    JOIN files f ON c.loc IS NOT NULL AND starts_with(f.file_path, c.loc || '/')
),
marks AS (
    SELECT c.*,
           lower(c.full_name) IN (SELECT lower(source) FROM run_ledger
                                  WHERE status = 'completed' AND action <> 'SYNC_SCHEMA')
           OR lower(c.catalog_name || '.' || c.schema_name) IN (SELECT lower(source) FROM run_ledger
                                  WHERE status = 'completed' AND action = 'SYNC_SCHEMA') AS migrated,
           lower(c.full_name) IN (SELECT lower(source) FROM run_ledger WHERE status = 'failed') AS failed
    FROM cat c
    WHERE c.catalog_name = 'hive_metastore' AND c.table_type <> 'VIEW'
)
SELECT schema_name,
       count(*) AS tables,
       count(*) FILTER (WHERE migrated) AS migrated,
       count(*) FILTER (WHERE migrated) / count(*) AS share,
       count(*) FILTER (WHERE failed AND NOT migrated) AS failed_only
FROM marks
GROUP BY schema_name
