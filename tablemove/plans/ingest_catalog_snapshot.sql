-- The catalog listing as a clean inventory keyed by table_id.
SELECT table_id,
       lower(catalog_name || '.' || schema_name || '.' || table_name) AS full_name,
       table_type, provider, location,
       coalesce(owner, list_filter(properties, lambda p: p.key = 'migration.owner')[1].value) AS owner,
       list_contains(list_transform(properties, lambda p: p.key), 'migration.deprecated_by')
         OR coalesce(lower(comment) LIKE '%deprecated%', false) AS is_deprecated,
       list_filter(properties, lambda p: p.key = 'migration.source')[1].value AS source_of_copy,
       CAST(len(partition_columns) AS INTEGER) AS n_partition_columns
FROM catalog_tables
