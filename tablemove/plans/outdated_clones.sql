-- Files that each clone lacks of its source, or holds although the source dropped them.
WITH clones AS (
    SELECT destination, source, start_time AS cloned_at,
           (SELECT min(table_id) FROM catalog_tables WHERE catalog_name || '.' || schema_name || '.' || table_name = source) AS table_id
    FROM run_ledger WHERE status = 'completed' AND action = 'DEEP_CLONE'
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
),
changes AS (SELECT DISTINCT ON (change_id) * FROM file_changes),
current AS (
    SELECT table_id, file_path, size_bytes, action FROM changes
    QUALIFY row_number() OVER (PARTITION BY table_id, file_path ORDER BY version DESC, change_id DESC) = 1
),
cloned AS (
    SELECT destination, file_path, action FROM changes JOIN clones USING (table_id) WHERE committed_at <= cloned_at
    QUALIFY row_number() OVER (PARTITION BY destination, file_path ORDER BY version DESC, change_id DESC) = 1
),
missing AS (
    SELECT destination, count(*) AS files, sum(coalesce(size_bytes, 0)) AS bytes
    FROM clones JOIN current USING (table_id)
    WHERE action = 'ADD' AND (destination, file_path) NOT IN (SELECT (destination, file_path) FROM cloned WHERE action = 'ADD')
    GROUP BY destination
),
dropped AS (
    SELECT destination, count(*) AS files
    FROM clones JOIN cloned USING (destination)
    WHERE action = 'ADD' AND (table_id, file_path) NOT IN (SELECT (table_id, file_path) FROM current WHERE action = 'ADD')
    GROUP BY destination
)
SELECT c.destination, source, cloned_at,
       CASE WHEN table_id IS NOT NULL THEN coalesce(m.files, 0) END AS files_to_copy,
       CASE WHEN table_id IS NOT NULL THEN coalesce(m.bytes, 0)::BIGINT END AS bytes_to_copy,
       CASE WHEN table_id IS NOT NULL THEN coalesce(d.files, 0) END AS files_to_drop
FROM clones c LEFT JOIN missing m ON m.destination = c.destination LEFT JOIN dropped d ON d.destination = c.destination
