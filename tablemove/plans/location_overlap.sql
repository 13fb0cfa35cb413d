-- Ordered pairs of distinct tables whose locations are equal or nested.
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
, e AS (SELECT table_id, full_name, table_type, loc FROM cat WHERE loc IS NOT NULL)
SELECT o.full_name AS outer_name, i.full_name AS inner_name,
       CASE WHEN i.loc = o.loc THEN 'same' ELSE 'nested' END AS relation,
       o.table_type AS outer_type, i.table_type AS inner_type
FROM e o
JOIN e i ON o.table_id <> i.table_id AND (i.loc = o.loc OR starts_with(i.loc, o.loc || '/'))
