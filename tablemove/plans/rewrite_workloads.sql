-- Saved queries with migrated tables under their new names. Texts are cut into strings, comments, names and single characters.
WITH copies AS (
    SELECT lower(source) AS old, destination AS new FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA' AND lower(source) LIKE 'hive\_metastore.%' ESCAPE '\'
    QUALIFY row_number() OVER (PARTITION BY lower(source) ORDER BY end_time DESC NULLS LAST, attempt_id DESC) = 1
),
old_tables AS (
    SELECT old, any_value(new) AS new FROM (
        SELECT old, new FROM copies
        UNION ALL SELECT lower(catalog_name || '.' || schema_name || '.' || table_name), NULL FROM catalog_tables WHERE catalog_name = 'hive_metastore'
    ) GROUP BY old
),
queries AS (SELECT DISTINCT query_id, sql_text FROM saved_queries),
cut AS (
    SELECT query_id, regexp_extract_all(sql_text,
        '(?s)''(?:[^''\\]|\\.)*(?:''|\\?\z)|"(?:[^"\\]|\\.)*(?:"|\\?\z)|--[^\n]*|/\*.*?(?:\*/|\z)|(?:`[^`]+`|[\pL\pN_]+)(?:\s*\.\s*(?:`[^`]+`|[\pL\pN_]+))*|.') AS tokens
    FROM queries
),
tokens AS (SELECT query_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS i FROM cut),
parts AS (
    SELECT *, CASE WHEN regexp_matches(token, '^[`\pL\pN_]') THEN list_transform(regexp_extract_all(token, '`[^`]+`|[\pL\pN_]+'), lambda p: lower(replace(p, '`', ''))) ELSE [] END AS p
    FROM tokens
),
found AS (
    SELECT query_id, i, token, coalesce(a.old, b.old) AS old, coalesce(a.new, b.new) AS new, CASE WHEN a.old IS NOT NULL THEN 3 ELSE 2 END AS size
    FROM parts LEFT JOIN old_tables a ON len(p) >= 3 AND a.old = p[1] || '.' || p[2] || '.' || p[3]
               LEFT JOIN old_tables b ON len(p) >= 2 AND b.old = 'hive_metastore.' || p[1] || '.' || p[2]
),
renamed AS (
    SELECT query_id, i, old, new, CASE WHEN new IS NULL THEN token ELSE
        '`' || replace(new, '.', '`.`') || '`' || substr(token, 1 + length(regexp_extract(token,
            CASE size WHEN 3 THEN '^(?:`[^`]+`|[\pL\pN_]+)(?:\s*\.\s*(?:`[^`]+`|[\pL\pN_]+)){2}' ELSE '^(?:`[^`]+`|[\pL\pN_]+)(?:\s*\.\s*(?:`[^`]+`|[\pL\pN_]+)){1}' END))) END AS token
    FROM found
),
joined AS (
    SELECT query_id, string_agg(token, '' ORDER BY i) AS new_text,
           list_sort(list(DISTINCT old) FILTER (new IS NOT NULL)) AS replaced, list_sort(list(DISTINCT old) FILTER (old IS NOT NULL AND new IS NULL)) AS remaining
    FROM renamed GROUP BY query_id
)
SELECT query_id, CASE WHEN sql_text = '' THEN '' ELSE new_text END AS new_text, coalesce(replaced, []) AS replaced, coalesce(remaining, []) AS remaining
FROM queries LEFT JOIN joined USING (query_id)
