WITH endings AS (
    SELECT *, CASE WHEN event = 'failed' THEN 'failed' WHEN result LIKE 'skipped%' THEN 'skipped'
                   ELSE 'worked' END AS ending,
           if(ending = 'worked', duration_seconds, NULL) AS seconds
    FROM $log_records WHERE event <> 'started'
)
SELECT stage, date_trunc('month', logged_at)::DATE AS month,
       count(*) FILTER (ending = 'worked') AS worked,
       count(*) FILTER (ending = 'skipped') AS skipped,
       count(*) FILTER (ending = 'failed') AS failed,
       quantile_cont(seconds, 0.5) AS median_seconds, quantile_cont(seconds, 0.95) AS p95_seconds,
       max(seconds) AS max_seconds
FROM endings GROUP BY ALL
