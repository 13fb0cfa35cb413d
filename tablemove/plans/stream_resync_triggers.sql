-- What each synced copy needs after later changes to its source.
WITH cat AS (
    SELECT *, catalog_name || '.' || schema_name || '.' || table_name AS full_name,
           list_filter(properties, lambda p: p.key = 'migration.source')[1].value AS copied_from
    FROM catalog_tables
),
copies AS (
    SELECT d.full_name AS destination, d.created_at AS copy_created_at, s.table_id AS source_table_id
    FROM cat d JOIN cat s ON s.full_name = d.copied_from
    WHERE d.table_type = 'EXTERNAL'
),
events AS (
    SELECT * FROM catalog_events
    QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
SELECT c.destination, e.event_id, e.event_time,
       CASE e.event_type WHEN 'APPEND_FILES' THEN 'refresh'
                         WHEN 'ADD_PARTITION' THEN 'repair_partitions'
                         ELSE 'reregister' END AS need
FROM events e JOIN copies c ON c.source_table_id = e.table_id
WHERE e.event_type IN ('APPEND_FILES', 'ADD_PARTITION', 'ALTER_COLUMNS')
  AND e.event_time > c.copy_created_at
