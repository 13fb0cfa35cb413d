-- Every catalog entry with the data files, bytes and footer rows found under its location.
WITH files AS (SELECT DISTINCT * FROM data_files),
cat AS (
    SELECT *,
           catalog_name || '.' || schema_name || '.' || table_name AS full_name,
           regexp_replace(location, '/$', '') AS loc,
           list_contains(list_transform(properties, lambda p: p.key), 'migration.deprecated_by')
             OR coalesce(lower(comment) LIKE '%deprecated%', false) AS deprecated,
           coalesce(owner, list_filter(properties, lambda p: p.key = 'migration.owner')[1].value) AS owner_eff
    FROM catalog_tables
),
member AS (
    SELECT c.table_id, c.full_name, c.catalog_name, c.owner_eff, f.*,
           NOT list_bool_or(list_transform(string_split(f.file_path, '/'), lambda p: starts_with(p, '_'))) AS is_data
    FROM cat c
    JOIN files f ON c.loc IS NOT NULL AND starts_with(f.file_path, c.loc || '/')
)
, totals AS (
    SELECT table_id, count(*) AS files, sum(size_bytes) AS bytes,
           CASE WHEN count(record_count) = count(*) THEN sum(record_count) END AS rows
    FROM member WHERE is_data GROUP BY table_id
)
SELECT c.table_id, c.full_name, c.table_type, c.provider, c.deprecated,
       CAST(coalesce(t.files, 0) AS BIGINT) AS files,
       CAST(coalesce(t.bytes, 0) AS BIGINT) AS bytes,
       CAST(t.rows AS BIGINT) AS rows
FROM cat c LEFT JOIN totals t ON t.table_id = c.table_id
