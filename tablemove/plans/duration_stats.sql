-- Exact duration statistics per action and status.
WITH d AS (
    SELECT action, status, rows_copied,
           (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS dur
    FROM run_ledger
    WHERE end_time IS NOT NULL
)
SELECT action, status,
       count(*) AS attempts,
       avg(dur) AS mean_s,
       max(dur) AS max_s,
       median(dur) AS median_s,
       sum(dur) FILTER (WHERE rows_copied > 0)
         / sum(rows_copied) FILTER (WHERE rows_copied > 0) * 1e6 AS seconds_per_million_rows
FROM d
GROUP BY action, status
