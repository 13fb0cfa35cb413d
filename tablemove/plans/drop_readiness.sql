-- Whether each migrated source can be dropped, with the first blocker.
WITH access AS (
    SELECT * FROM access_log
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1
),
cat AS (
    SELECT *,
           catalog_name || '.' || schema_name || '.' || table_name AS full_name,
           list_contains(list_transform(properties, lambda p: p.key), 'migration.deprecated_by')
             OR coalesce(lower(comment) LIKE '%deprecated%', false) AS deprecated,
           list_filter(properties, lambda p: p.key = 'migration.deprecated_by')[1].value AS replacement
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
migrated AS (
    SELECT source, destination, action, coalesce(shares_storage, false) AS ledger_shared
    FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA'
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
),
files AS (SELECT DISTINCT * FROM data_files),
located AS (
    SELECT table_id, lower(full_name) AS k, regexp_replace(location, '/$', '') AS loc, full_name FROM cat
),
totals AS (
    SELECT l.table_id, count(*) AS files,
           CASE WHEN count(f.record_count) = count(*) THEN sum(f.record_count) END AS rows
    FROM located l
    JOIN files f ON l.loc IS NOT NULL AND starts_with(f.file_path, l.loc || '/')
    WHERE NOT list_bool_or(list_transform(string_split(f.file_path, '/'), lambda p: starts_with(p, '_')))
    GROUP BY l.table_id
),
side AS (
    SELECT k, any_value(CASE WHEN t.files IS NULL THEN 0 ELSE t.rows END) AS rows
    FROM located l LEFT JOIN totals t ON t.table_id = l.table_id
    GROUP BY k
),
recent AS (
    SELECT lower(full_name) AS k, count(DISTINCT reader) AS readers, max(event_time) AS last_access
    FROM resolved WHERE event_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00'
    GROUP BY 1
),
overlap AS (
    SELECT DISTINCT lower(o.full_name) AS k FROM located o JOIN located i
      ON o.table_id <> i.table_id AND o.loc IS NOT NULL AND i.loc IS NOT NULL
     AND (i.loc = o.loc OR starts_with(i.loc, o.loc || '/'))
    UNION
    SELECT DISTINCT lower(i.full_name) FROM located o JOIN located i
      ON o.table_id <> i.table_id AND o.loc IS NOT NULL AND i.loc IS NOT NULL
     AND (i.loc = o.loc OR starts_with(i.loc, o.loc || '/'))
),
j AS (
    SELECT m.source, m.destination, m.action,
           s.k IS NOT NULL AS source_found,
           d.k IS NOT NULL AS copy_exists,
           s.rows AS source_rows, d.rows AS destination_rows,
           coalesce(r.readers, 0) AS recent_readers, r.last_access,
           m.ledger_shared OR lower(m.source) IN (SELECT k FROM overlap) AS shares_storage
    FROM migrated m
    LEFT JOIN side s ON s.k = lower(m.source)
    LEFT JOIN side d ON d.k = lower(m.destination)
    LEFT JOIN recent r ON r.k = lower(m.source)
),
b AS (
    SELECT *,
           CASE WHEN NOT source_found THEN 'source missing'
                WHEN NOT copy_exists THEN 'copy missing'
                WHEN source_rows IS NULL OR destination_rows IS NULL THEN 'row counts unknown'
                WHEN source_rows <> destination_rows THEN 'row counts differ'
                WHEN recent_readers > 0 THEN 'recent readers'
                WHEN shares_storage THEN 'shared storage'
           END AS blocker
    FROM j
)
SELECT source, destination, action, copy_exists,
       CAST(source_rows AS BIGINT) AS source_rows, CAST(destination_rows AS BIGINT) AS destination_rows,
       CAST(recent_readers AS BIGINT) AS recent_readers, last_access, shares_storage,
       blocker, blocker IS NULL AS ready
FROM b
