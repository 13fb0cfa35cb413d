-- Footer row counts of every managed copy and its source.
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
)
, totals AS (
    SELECT table_id, count(*) AS files,
           CASE WHEN count(record_count) = count(*) THEN sum(record_count) END AS rows
    FROM member WHERE is_data GROUP BY table_id
),
side AS (
    SELECT c.table_id, lower(c.full_name) AS k, c.full_name,
           CASE WHEN t.files IS NULL THEN 0 ELSE t.rows END AS rows
    FROM cat c LEFT JOIN totals t ON t.table_id = c.table_id
),
copies AS (
    SELECT table_id, full_name AS destination,
           list_filter(properties, lambda p: p.key = 'migration.source')[1].value AS source
    FROM cat
    WHERE table_type = 'MANAGED'
      AND list_filter(properties, lambda p: p.key = 'migration.source')[1].value IS NOT NULL
)
SELECT c.destination, c.source,
       CAST(s.rows AS BIGINT) AS source_rows,
       CAST(d.rows AS BIGINT) AS destination_rows,
       CAST(d.rows - s.rows AS BIGINT) AS difference
FROM copies c
JOIN side s ON s.k = lower(c.source)
JOIN side d ON d.table_id = c.table_id
