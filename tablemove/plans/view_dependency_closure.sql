-- Every table or view each view reaches through depends_on, with the shortest depth.
WITH RECURSIVE edges AS (
    SELECT DISTINCT lower(catalog_name || '.' || schema_name || '.' || table_name) AS src, lower(d) AS dst
    FROM catalog_tables, unnest(depends_on) AS u(d)
    WHERE table_type = 'VIEW' AND d IS NOT NULL
),
bound AS (SELECT count(DISTINCT src) + 1 AS n FROM edges),
walk(start, node, depth) AS (
    SELECT src, dst, 1 FROM edges
    UNION
    SELECT w.start, e.dst, w.depth + 1
    FROM walk w JOIN edges e ON e.src = w.node
    WHERE w.depth < (SELECT n FROM bound)
),
known AS (SELECT DISTINCT lower(catalog_name || '.' || schema_name || '.' || table_name) AS k FROM catalog_tables)
SELECT start AS view_name, node AS dependency, CAST(min(depth) AS INTEGER) AS depth,
       node IN (SELECT k FROM known) AS "exists"
FROM walk
GROUP BY start, node
