-- Migrated sources lacking the deprecation marking that points to their latest copy.
WITH cat AS (
    SELECT lower(catalog_name || '.' || schema_name || '.' || table_name) AS k,
           any_value(comment) AS comment,
           any_value(list_contains(list_transform(properties, lambda p: p.key), 'migration.deprecated_by')) AS marked
    FROM catalog_tables GROUP BY 1
),
latest AS (
    SELECT source, destination FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA'
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
),
j AS (
    SELECT l.source, l.destination,
           CASE WHEN c.k IS NULL THEN 'missing_table'
                WHEN NOT coalesce(contains(lower(c.comment), lower(l.destination)), false) THEN 'no_comment'
                WHEN NOT c.marked THEN 'no_property' END AS problem
    FROM latest l LEFT JOIN cat c ON c.k = lower(l.source)
)
SELECT * FROM j WHERE problem IS NOT NULL
