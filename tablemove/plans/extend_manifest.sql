-- Source tables that neither the manifest nor a completed run covers, as draft entries.
WITH tables AS (
    SELECT *, lower(trim(schema_name)) AS s, lower(trim(table_name)) AS t,
           CASE WHEN table_type = 'MANAGED' THEN 'DEEP_CLONE' ELSE 'SYNC' END AS migration_type
    FROM catalog_tables WHERE catalog_name = 'hive_metastore' AND table_type <> 'VIEW'
),
listed AS (
    SELECT lower(trim(source_schema)) AS s, nullif(lower(trim(source_table)), '') AS t FROM migration_manifest
),
done AS (SELECT lower(trim(source)) AS source, action = 'SYNC_SCHEMA' AS whole FROM run_ledger WHERE status = 'completed'),
left_over AS (
    SELECT * FROM tables
    WHERE NOT EXISTS (SELECT 1 FROM listed WHERE listed.s = tables.s AND (listed.t IS NULL OR listed.t = tables.t))
      AND NOT EXISTS (SELECT 1 FROM done WHERE NOT whole AND source = 'hive_metastore.' || tables.s || '.' || tables.t)
      AND NOT EXISTS (SELECT 1 FROM done WHERE whole AND source = 'hive_metastore.' || tables.s)
),
owners AS (
    SELECT lower(trim(schema_name)) AS s, owner AS schema_owner FROM catalog_schemas WHERE catalog_name = 'hive_metastore'
    QUALIFY row_number() OVER (PARTITION BY lower(trim(schema_name)) ORDER BY schema_id) = 1
)
SELECT row_number() OVER (ORDER BY migration_type DESC, schema_name, table_name, table_id) AS position, migration_type,
       schema_name AS source_schema, table_name AS source_table, 'prod_main' AS destination_catalog, schema_name AS destination_schema,
       coalesce(owner, schema_owner) AS owner,
       migration_type = 'DEEP_CLONE' AND coalesce(lower(provider) <> 'delta', true) AS needs_conversion
FROM left_over LEFT JOIN owners USING (s)
