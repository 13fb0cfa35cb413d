-- Destinations that never completed and whose latest attempt failed.
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY destination ORDER BY start_time DESC, attempt_id DESC) AS rn,
           count(*) FILTER (WHERE status = 'failed') OVER (PARTITION BY destination) AS failures,
           min(start_time) FILTER (WHERE status = 'failed') OVER (PARTITION BY destination) AS first_failure,
           bool_or(status = 'completed') OVER (PARTITION BY destination) AS any_completed
    FROM run_ledger
)
SELECT destination, seq, source, failures, error AS last_error, first_failure
FROM ranked
WHERE rn = 1 AND status = 'failed' AND NOT any_completed
