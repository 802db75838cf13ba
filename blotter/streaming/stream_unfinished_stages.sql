WITH records AS MATERIALIZED $log_records
SELECT line_id, log_id, stage, logged_at AS started_at
FROM records began
WHERE event = 'started' AND NOT EXISTS (
    SELECT 1 FROM records ended
    WHERE ended.log_id = began.log_id AND ended.stage = began.stage AND ended.event <> 'started'
      AND ended.line_id > began.line_id
      AND ended.logged_at BETWEEN began.logged_at AND began.logged_at + INTERVAL 600 SECONDS
)
