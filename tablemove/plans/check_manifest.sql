-- Every manifest entry checked, with defaults filled and full names resolved.
WITH m AS (
    SELECT * FROM migration_manifest
    QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
n AS (
    SELECT seq,
           coalesce(nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), ''), 'unnamed') AS name,
           migration_type,
           nullif(regexp_replace(migration_type, '^\s+|\s+$', '', 'g'), '') AS type_present,
           lower(nullif(regexp_replace(source_schema, '^\s+|\s+$', '', 'g'), '')) AS source_schema,
           lower(nullif(regexp_replace(source_table, '^\s+|\s+$', '', 'g'), '')) AS source_table,
           lower(nullif(regexp_replace(destination_catalog, '^\s+|\s+$', '', 'g'), '')) AS destination_catalog,
           lower(nullif(regexp_replace(destination_schema, '^\s+|\s+$', '', 'g'), '')) AS destination_schema,
           lower(nullif(regexp_replace(destination_table, '^\s+|\s+$', '', 'g'), '')) AS destination_table,
           nullif(regexp_replace(owner, '^\s+|\s+$', '', 'g'), '') AS owner,
           coalesce(sync_as_external, false) AS as_external
    FROM m
),
checked AS (
    SELECT *,
           CASE
               WHEN type_present IS NULL THEN 'missing migration_type'
               WHEN source_schema IS NULL THEN 'missing source_schema'
               WHEN destination_catalog IS NULL THEN 'missing destination_catalog'
               WHEN destination_schema IS NULL THEN 'missing destination_schema'
               WHEN owner IS NULL THEN 'missing owner'
               WHEN migration_type NOT IN ('SYNC', 'DEEP_CLONE') THEN 'unknown migration_type'
               WHEN migration_type = 'DEEP_CLONE' AND source_table IS NULL THEN 'clone needs source_table'
           END AS reason,
           CASE WHEN source_table IS NULL THEN 'schema' ELSE 'table' END AS level,
           CASE WHEN source_table IS NULL THEN 'hive_metastore.' || source_schema
                ELSE 'hive_metastore.' || source_schema || '.' || source_table END AS source,
           CASE WHEN source_table IS NULL THEN destination_catalog || '.' || destination_schema
                ELSE destination_catalog || '.' || destination_schema || '.' || coalesce(destination_table, source_table)
           END AS destination
    FROM n
)
SELECT seq, name, migration_type, reason IS NULL AS valid, reason, level, source, destination, owner, as_external
FROM checked
