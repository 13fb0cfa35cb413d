-- Per table: schema, partition and append events, last change and late arrivals.
WITH e AS (
    SELECT * FROM catalog_events
    QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
, last AS (
    SELECT table_id, table_full_name FROM e
    QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT e.table_id,
       any_value(last.table_full_name) AS full_name,
       count(*) FILTER (WHERE event_type = 'ALTER_COLUMNS') AS alter_count,
       count(*) FILTER (WHERE event_type = 'ADD_PARTITION') AS partition_adds,
       count(*) FILTER (WHERE event_type = 'APPEND_FILES') AS appends,
       max(event_time) AS last_change,
       count(*) FILTER (WHERE ingested_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM e JOIN last ON last.table_id = e.table_id
GROUP BY e.table_id
