-- The deprecation comment for each source, from its latest completed table-level attempt.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY source ORDER BY end_time DESC NULLS LAST, attempt_id DESC) AS rn
    FROM run_ledger
    WHERE status = 'completed' AND action <> 'SYNC_SCHEMA'
)
SELECT source, destination,
       'This table is deprecated. Please use ' || destination || ' instead of ' || source || '.' AS comment
FROM ranked
WHERE rn = 1
