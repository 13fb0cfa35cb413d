-- Files under no table location, totalled per folder.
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
, owned AS (SELECT DISTINCT file_path FROM member)
SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
       count(*) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes,
       max(modified_at) AS newest
FROM files
WHERE file_path NOT IN (SELECT file_path FROM owned)
GROUP BY 1
