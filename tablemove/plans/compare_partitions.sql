-- Rows per partition value on each side; null is a value of its own.
WITH s AS (SELECT log_date, count(*) AS n FROM app_logs GROUP BY log_date),
d AS (SELECT log_date, count(*) AS n FROM app_logs_moved GROUP BY log_date),
j AS (
    SELECT coalesce(s.log_date, d.log_date) AS log_date,
           coalesce(s.n, 0) AS source_rows,
           coalesce(d.n, 0) AS destination_rows
    FROM s FULL JOIN d ON s.log_date IS NOT DISTINCT FROM d.log_date
)
SELECT log_date, source_rows, destination_rows,
       CASE WHEN source_rows = destination_rows THEN 'same'
            WHEN destination_rows = 0 THEN 'missing'
            WHEN source_rows = 0 THEN 'extra'
            ELSE 'different' END AS status
FROM j
