-- Outcome of the most recent attempt per destination.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY destination ORDER BY start_time DESC, attempt_id DESC) AS rn,
           count(*) OVER (PARTITION BY destination) AS attempts,
           bool_or(status = 'completed') OVER (PARTITION BY destination) AS ever_completed
    FROM run_ledger
)
SELECT destination, status, action, source, run_id, attempt_id, attempts, ever_completed
FROM ranked
WHERE rn = 1
