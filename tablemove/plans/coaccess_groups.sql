-- Tables written by the same jobs, as connected groups.
WITH RECURSIVE access AS (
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
writes AS (
    SELECT DISTINCT client, full_name FROM resolved
    WHERE status = 'OK' AND action IN ('INSERT', 'MERGE', 'UPDATE', 'DELETE') AND starts_with(client, 'job-')
),
links AS (
    SELECT DISTINCT a.full_name AS a, b.full_name AS b
    FROM writes a JOIN writes b ON a.client = b.client
),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
groups AS (SELECT a AS full_name, min(b) AS group_id FROM reach GROUP BY a)
SELECT full_name, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM groups
