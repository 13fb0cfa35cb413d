-- Longest dependency chain below each source table and view; null on or behind a cycle.
WITH RECURSIVE nodes AS (
    SELECT lower(catalog_name || '.' || schema_name || '.' || table_name) AS node, any_value(table_type) AS table_type
    FROM catalog_tables WHERE catalog_name = 'hive_metastore' GROUP BY 1
),
edges AS (
    SELECT DISTINCT lower(catalog_name || '.' || schema_name || '.' || table_name) AS src, lower(d) AS dst
    FROM catalog_tables, unnest(depends_on) AS u(d)
    WHERE catalog_name = 'hive_metastore' AND table_type = 'VIEW'
      AND lower(d) IN (SELECT node FROM nodes)
),
bound AS (SELECT count(*) + 1 AS n FROM nodes),
walk(start, node, depth) AS (
    SELECT src, dst, 1 FROM edges
    UNION
    SELECT w.start, e.dst, w.depth + 1
    FROM walk w JOIN edges e ON e.src = w.node
    WHERE w.depth < (SELECT n FROM bound)
),
cyclic AS (SELECT DISTINCT start AS node FROM walk WHERE start = node),
blocked AS (
    SELECT node FROM cyclic
    UNION
    SELECT DISTINCT w.start FROM walk w JOIN cyclic c ON c.node = w.node
),
longest AS (SELECT start AS node, max(depth) AS level FROM walk GROUP BY start)
SELECT n.node AS full_name, n.table_type,
       CASE WHEN n.node IN (SELECT node FROM blocked) THEN NULL
            ELSE CAST(coalesce(l.level, 0) AS INTEGER) END AS level
FROM nodes n LEFT JOIN longest l ON l.node = n.node
