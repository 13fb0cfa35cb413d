-- Attempts, entries and durations per status, plus a total row.
WITH d AS (
    SELECT status, seq,
           CASE WHEN start_time IS NOT NULL AND end_time IS NOT NULL
                THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS dur
    FROM run_ledger
)
SELECT status, count(*) AS attempts, count(DISTINCT seq) AS entries,
       sum(dur) AS total_seconds, max(dur) AS max_seconds
FROM d GROUP BY status
UNION ALL
SELECT 'total', count(*), count(DISTINCT seq), sum(dur), max(dur) FROM d
