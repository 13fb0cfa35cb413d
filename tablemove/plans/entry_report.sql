-- Each manifest entry of each run: the last attempt decides for a table, the worst table for the entry.
WITH deciding AS (
    SELECT *, list_position(['failed', 'validation_failed', 'completed', 'dry_run_success', 'skipped'], status) AS place
    FROM run_ledger
    QUALIFY row_number() OVER (PARTITION BY run_id, seq, destination ORDER BY start_time DESC, attempt_id DESC) = 1
),
outcomes AS (
    SELECT run_id, seq, arg_min(status, place) AS status, count(*) AS tables
    FROM deciding GROUP BY run_id, seq
),
errors AS (
    SELECT run_id, seq, error FROM deciding WHERE status = 'failed'
    QUALIFY row_number() OVER (PARTITION BY run_id, seq ORDER BY attempt_id) = 1
),
names AS (
    SELECT run_id, seq, coalesce(name, 'unnamed') AS name, migration_type FROM run_ledger
    QUALIFY row_number() OVER (PARTITION BY run_id, seq ORDER BY attempt_id) = 1
),
totals AS (
    SELECT run_id, seq, count(*) AS attempts, sum(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s
    FROM run_ledger GROUP BY run_id, seq
)
SELECT run_id, seq, name, migration_type, status, tables, attempts, duration_s, error
FROM totals JOIN names USING (run_id, seq) JOIN outcomes USING (run_id, seq) LEFT JOIN errors USING (run_id, seq)
