-- Failed attempts grouped by error class and action.
WITH failed AS (
    SELECT
        CASE
            WHEN error IS NULL THEN 'unknown'
            WHEN starts_with(error, '[') THEN regexp_extract(error, '^\[([^\]]*)', 1)
            ELSE split_part(split_part(error, chr(10), 1), ':', 1)
        END AS error_class,
        action,
        destination,
        attempt_id,
        split_part(error, chr(10), 1) AS first_line
    FROM run_ledger
    WHERE status = 'failed'
)
SELECT error_class, action,
       count(*) AS attempts,
       count(DISTINCT destination) AS entries,
       arg_min_null(first_line, attempt_id) AS example
FROM failed
GROUP BY error_class, action
