-- The durable ledger after merging every run: one row per attempt with its duration.
SELECT *,
       CASE WHEN end_time IS NOT NULL THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS duration_seconds
FROM run_ledger
