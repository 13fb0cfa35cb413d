-- Copies that would lose their files if their managed source were dropped, with the copy's readers.
WITH access AS (
    SELECT * FROM access_log
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1
),
cat AS (
    SELECT *,
           catalog_name || '.' || schema_name || '.' || table_name AS full_name,
           regexp_replace(location, '/$', '') AS loc
    FROM catalog_tables
),
named AS (
    SELECT *, lower(replace(regexp_replace(table_name, '^\s+|\s+$', '', 'g'), '`', '')) AS n
    FROM access
),
resolved AS (
    SELECT named.* EXCLUDE (n, table_name), cat.full_name, cat.table_id,
           lower(regexp_replace(principal, '^\s+|\s+$', '', 'g')) AS reader
    FROM named
    JOIN cat ON cat.full_name = CASE WHEN len(string_split(n, '.')) = 2 THEN 'hive_metastore.' || n ELSE n END
),
pairs AS (
    SELECT source, destination, action, coalesce(shares_storage, false) AS ledger_shared
    FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA'
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
),
named_tables AS (
    SELECT lower(full_name) AS k,
           arg_min(table_id, table_id) AS table_id,
           arg_min(table_type, table_id) AS table_type,
           arg_min(loc, table_id) AS loc
    FROM cat GROUP BY 1
),
at_risk AS (
    SELECT p.*, s.loc AS source_location, d.loc AS copy_location, d.table_id AS copy_id, d.k AS copy_k,
           CASE WHEN d.loc = s.loc THEN 'same' ELSE 'nested' END AS relation
    FROM pairs p
    JOIN named_tables s ON s.k = lower(p.source)
    JOIN named_tables d ON d.k = lower(p.destination)
    WHERE s.table_type = 'MANAGED' AND d.table_type <> 'MANAGED'
      AND (d.loc = s.loc OR starts_with(d.loc, s.loc || '/'))
),
files AS (SELECT DISTINCT * FROM data_files),
totals AS (
    SELECT c.table_id, count(*) AS files, sum(f.size_bytes) AS bytes
    FROM cat c
    JOIN files f ON c.loc IS NOT NULL AND starts_with(f.file_path, c.loc || '/')
    WHERE NOT list_bool_or(list_transform(string_split(f.file_path, '/'), lambda p: starts_with(p, '_')))
    GROUP BY c.table_id
),
reads AS (
    SELECT lower(full_name) AS k, count(DISTINCT reader) AS readers, count(*) AS reads, max(event_time) AS last_read
    FROM resolved WHERE action = 'SELECT'
    GROUP BY 1
)
SELECT a.source, a.destination, a.action, a.ledger_shared, a.source_location, a.copy_location, a.relation,
       CAST(coalesce(t.files, 0) AS BIGINT) AS copy_files,
       CAST(coalesce(t.bytes, 0) AS BIGINT) AS copy_bytes,
       CAST(coalesce(r.readers, 0) AS BIGINT) AS copy_readers,
       CAST(coalesce(r.reads, 0) AS BIGINT) AS copy_reads,
       r.last_read AS last_copy_read
FROM at_risk a
LEFT JOIN totals t ON t.table_id = a.copy_id
LEFT JOIN reads r ON r.k = a.copy_k
