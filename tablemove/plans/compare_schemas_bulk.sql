-- Per copy: columns missing, extra and retyped against its source.
WITH cat AS (
    SELECT *,
           catalog_name || '.' || schema_name || '.' || table_name AS full_name,
           list_filter(properties, lambda p: p.key = 'migration.source')[1].value AS copied_from
    FROM catalog_tables
),
pairs AS (
    SELECT d.table_id AS d_id, d.full_name AS destination, s.table_id AS s_id, s.full_name AS source
    FROM cat d JOIN cat s ON s.full_name = d.copied_from
),
cols AS (SELECT DISTINCT table_id, ordinal, column_name, data_type FROM table_columns),
sc AS (SELECT p.destination, p.source, c.column_name, c.data_type AS s_type FROM pairs p JOIN cols c ON c.table_id = p.s_id),
dc AS (SELECT p.destination, p.source, c.column_name, c.data_type AS d_type FROM pairs p JOIN cols c ON c.table_id = p.d_id),
cj AS (
    SELECT coalesce(sc.destination, dc.destination) AS destination,
           coalesce(sc.source, dc.source) AS source,
           coalesce(sc.column_name, dc.column_name) AS item,
           s_type, d_type
    FROM sc FULL JOIN dc
      ON sc.destination = dc.destination AND sc.source = dc.source AND sc.column_name = dc.column_name
)
, per AS (
    SELECT destination, source,
           list_sort(list(item) FILTER (WHERE d_type IS NULL)) AS missing_columns,
           list_sort(list(item) FILTER (WHERE s_type IS NULL)) AS extra_columns,
           list_sort(list(item) FILTER (WHERE s_type IS NOT NULL AND d_type IS NOT NULL
                                        AND lower(s_type) <> lower(d_type))) AS retyped_columns
    FROM cj GROUP BY destination, source
),
out AS (
    SELECT DISTINCT p.destination, p.source,
           coalesce(per.missing_columns, CAST([] AS VARCHAR[])) AS missing_columns,
           coalesce(per.extra_columns, CAST([] AS VARCHAR[])) AS extra_columns,
           coalesce(per.retyped_columns, CAST([] AS VARCHAR[])) AS retyped_columns
    FROM pairs p LEFT JOIN per ON per.destination = p.destination AND per.source = p.source
)
SELECT *, len(missing_columns) = 0 AND len(extra_columns) = 0 AND len(retyped_columns) = 0 AS same_schema
FROM out
