-- Owner each migrated copy carries against the owner its manifest entry asked for.
WITH cat AS (
    SELECT lower(catalog_name || '.' || schema_name || '.' || table_name) AS k,
           any_value(list_filter(properties, lambda p: p.key = 'migration.owner')[1].value) AS actual_owner
    FROM catalog_tables GROUP BY 1
),
latest AS (
    SELECT destination, seq FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA'
    QUALIFY row_number() OVER (PARTITION BY destination ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
),
owners AS (
    SELECT seq, any_value(regexp_replace(owner, '^\s+|\s+$', '', 'g')) AS expected_owner
    FROM migration_manifest GROUP BY seq
),
active AS (SELECT DISTINCT lower(principal_name) AS p FROM principals WHERE active),
j AS (
    SELECT l.destination, o.expected_owner, c.actual_owner, c.k IS NOT NULL AS found,
           lower(o.expected_owner) IN (SELECT p FROM active) AS known
    FROM latest l
    JOIN owners o ON o.seq = l.seq AND length(o.expected_owner) > 0
    LEFT JOIN cat c ON c.k = lower(l.destination)
)
SELECT destination, expected_owner, actual_owner, found,
       CASE WHEN NOT found THEN 'missing_table'
            WHEN actual_owner IS NULL THEN 'no_owner'
            WHEN actual_owner <> expected_owner THEN 'owner_mismatch'
            WHEN NOT known THEN 'unknown_principal' END AS problem
FROM j
