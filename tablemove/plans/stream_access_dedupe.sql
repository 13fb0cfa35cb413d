-- One row per request_id with every access-log column.
SELECT * FROM access_log
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY ingested_at) = 1
