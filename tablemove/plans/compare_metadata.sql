-- Column and property differences between each copy and its source.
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
, props AS (
    SELECT table_id, kv.key AS key, any_value(kv.value) AS value
    FROM (SELECT table_id, unnest(properties) AS kv FROM catalog_tables)
    WHERE NOT starts_with(kv.key, 'migration.')
    GROUP BY ALL
),
sp AS (SELECT p.destination, p.source, x.key, x.value AS s_value FROM pairs p JOIN props x ON x.table_id = p.s_id),
dp AS (SELECT p.destination, p.source, x.key, x.value AS d_value FROM pairs p JOIN props x ON x.table_id = p.d_id),
pj AS (
    SELECT coalesce(sp.destination, dp.destination) AS destination,
           coalesce(sp.source, dp.source) AS source,
           coalesce(sp.key, dp.key) AS item, s_value, d_value
    FROM sp FULL JOIN dp ON sp.destination = dp.destination AND sp.source = dp.source AND sp.key = dp.key
)
SELECT destination, source, 'column' AS section, item,
       CASE WHEN s_type IS NULL OR d_type IS NULL THEN 'presence' ELSE 'type' END AS attribute,
       s_type AS source_value, d_type AS destination_value
FROM cj
WHERE s_type IS NULL OR d_type IS NULL OR lower(s_type) <> lower(d_type)
UNION ALL
SELECT destination, source, 'property', item,
       CASE WHEN s_value IS NOT NULL AND d_value IS NOT NULL THEN 'value' ELSE 'presence' END,
       s_value, d_value
FROM pj
WHERE s_value IS NULL OR d_value IS NULL OR s_value <> d_value
