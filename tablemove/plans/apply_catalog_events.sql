-- Current state per table from the whole change feed; dropped tables left out.
WITH e AS (
    SELECT * FROM catalog_events
    QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
, last AS (
    SELECT table_id, table_full_name, event_type, event_time FROM e
    QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY event_time DESC, event_id DESC) = 1
),
agg AS (
    SELECT table_id,
           max(schema_version) AS schema_version,
           count(DISTINCT partition_value) FILTER (WHERE event_type = 'ADD_PARTITION') AS partitions,
           min(event_time) FILTER (WHERE event_type = 'CREATE_TABLE') AS created_at
    FROM e GROUP BY table_id
)
SELECT l.table_id, l.table_full_name AS full_name,
       CAST(a.schema_version AS INTEGER) AS schema_version,
       a.partitions,
       l.event_type AS last_event_type,
       l.event_time AS last_event_time,
       a.created_at
FROM last l JOIN agg a ON a.table_id = l.table_id
WHERE l.event_type <> 'DROP_TABLE'
