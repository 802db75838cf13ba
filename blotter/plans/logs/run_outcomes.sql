WITH assigned AS (
    SELECT *, max(if(message = 'Validation started', line_id, NULL))
              OVER (PARTITION BY log_id ORDER BY line_id) AS first_line_id
    FROM $log_records
), runs AS (
    SELECT first_line_id, log_id, arg_min(logged_at, line_id) AS started_at,
           arg_max(logged_at, line_id) AS ended_at,
           (count(DISTINCT stage) FILTER (event = 'complete'))::INT AS stages_completed,
           bool_or(message = 'Summary tables export complete') AS finished,
           first(result ORDER BY line_id) FILTER (message = 'Export complete') AS result,
           first(stage ORDER BY line_id) FILTER (event = 'failed') AS failed_stage,
           first(error ORDER BY line_id) FILTER (event = 'failed') AS error
    FROM assigned WHERE first_line_id IS NOT NULL GROUP BY first_line_id, log_id
)
SELECT first_line_id, log_id, started_at, ended_at, stages_completed,
       CASE WHEN failed_stage IS NOT NULL THEN 'failed' WHEN NOT finished THEN 'unfinished'
            WHEN result = 'exported' THEN 'loaded' WHEN result LIKE 'skipped%' THEN 'skipped'
            ELSE 'silent' END AS outcome,
       failed_stage, error
FROM runs
