-- Readers who could use a source before its cutover but are refused on its copy.
WITH access AS (
    SELECT *, lower(replace(regexp_replace(table_name, '^\s+|\s+$', '', 'g'), '`', '')) AS n
    FROM access_log
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1
),
named AS (
    SELECT *, CASE WHEN len(string_split(n, '.')) = 2 THEN 'hive_metastore.' || n ELSE n END AS used_name,
           lower(regexp_replace(principal, '^\s+|\s+$', '', 'g')) AS reader
    FROM access
),
cut AS (
    SELECT destination, source, end_time AS cutover
    FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA' AND end_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY end_time, attempt_id) = 1
),
had AS (
    SELECT DISTINCT destination, source, reader
    FROM cut JOIN named ON used_name = source AND event_time < cutover WHERE status = 'OK'
),
later AS (
    SELECT destination, reader, status, event_time, request_id
    FROM cut JOIN named ON used_name = destination AND event_time >= cutover WHERE status IN ('OK', 'DENIED')
),
refused AS (
    SELECT destination, reader, count(*) FILTER (status = 'DENIED') AS denials,
           max(event_time) FILTER (status = 'DENIED') AS last_denied,
           last(status ORDER BY event_time, request_id) AS latest
    FROM later GROUP BY destination, reader
)
SELECT destination, reader, source, denials, last_denied
FROM had JOIN refused USING (destination, reader) WHERE latest = 'DENIED'
