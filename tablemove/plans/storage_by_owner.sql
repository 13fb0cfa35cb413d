-- Tables, files and bytes per catalog and owner; a file counts once per group.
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
, tables AS (SELECT catalog_name, owner_eff AS owner, count(*) AS tables FROM cat GROUP BY ALL),
group_files AS (
    SELECT catalog_name, owner, count(*) AS files, sum(size_bytes) AS bytes
    FROM (SELECT DISTINCT catalog_name, owner_eff AS owner, file_path, size_bytes FROM member)
    GROUP BY ALL
)
SELECT t.catalog_name, t.owner, t.tables,
       CAST(coalesce(g.files, 0) AS BIGINT) AS files,
       CAST(coalesce(g.bytes, 0) AS BIGINT) AS bytes
FROM tables t
LEFT JOIN group_files g ON g.catalog_name = t.catalog_name AND g.owner IS NOT DISTINCT FROM t.owner
