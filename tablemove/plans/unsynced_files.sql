-- Synced destinations whose source storage got files after the last sync.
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
, syncs AS (
    SELECT destination, source, end_time AS last_sync FROM run_ledger
    WHERE status = 'completed' AND action IN ('SYNC_TABLE', 'SYNC_TABLE_AS_EXTERNAL')
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
)
SELECT s.destination, s.last_sync, count(*) AS new_files, CAST(sum(m.size_bytes) AS BIGINT) AS new_bytes
FROM syncs s
JOIN cat c ON c.full_name = s.source
JOIN member m ON m.table_id = c.table_id
WHERE m.modified_at > s.last_sync
GROUP BY s.destination, s.last_sync
