-- Row counts of the source and its copy.
WITH c AS (
    SELECT (SELECT count(*) FROM app_logs) AS source_rows,
           (SELECT count(*) FROM app_logs_moved) AS destination_rows
)
SELECT source_rows, destination_rows, destination_rows - source_rows AS difference,
       destination_rows = source_rows AS match
FROM c
