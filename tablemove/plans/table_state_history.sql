-- Validity interval of each schema version a table reached.
WITH e AS (
    SELECT * FROM catalog_events
    QUALIFY row_number() OVER (PARTITION BY event_id) = 1
)
, firsts AS (
    SELECT table_id, event_time AS t, event_id AS eid, 0 AS step, 1 AS v FROM e
    QUALIFY row_number() OVER (PARTITION BY table_id ORDER BY event_time, event_id) = 1
),
alters AS (
    SELECT table_id, event_time AS t, event_id AS eid, 1 AS step, schema_version AS v FROM e
    WHERE event_type = 'ALTER_COLUMNS'
),
starts AS (
    SELECT * FROM (SELECT * FROM firsts UNION ALL SELECT * FROM alters)
    QUALIFY row_number() OVER (PARTITION BY table_id, v ORDER BY t, eid, step) = 1
),
drops AS (
    SELECT table_id, max(event_time) AS dropped_at FROM e WHERE event_type = 'DROP_TABLE' GROUP BY table_id
)
SELECT s.table_id,
       CAST(s.v AS INTEGER) AS schema_version,
       s.t AS valid_from,
       lead(s.t) OVER (PARTITION BY s.table_id ORDER BY s.t, s.eid, s.step) AS valid_to,
       d.dropped_at
FROM starts s LEFT JOIN drops d ON d.table_id = s.table_id
