-- Each log record once, with its fields.
WITH entries AS (
    SELECT DISTINCT line_id, log_id, if(json_valid(line_text), line_text, NULL) AS entry
    FROM run_log
), fields AS (
    SELECT *, $json_string('/time') AS time_text, $json_string('/message') AS message FROM entries
)
SELECT line_id, log_id, entry, message,
       try_strptime(time_text, '%Y-%m-%d %H:%M:%S') AS logged_at,
       nullif(regexp_extract(message, '^(Validation|Transformation|Export|Summary tables export)'
                                      || ' (started|complete|failed)\z', 1), '') AS stage,
       if(stage IS NULL, NULL, split_part(message, ' ', -1)) AS event,
       if(json_type(entry, '/duration_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(json_extract(entry, '/duration_seconds') AS DOUBLE), NULL) AS duration_seconds,
       $json_string('/details/result') AS result,
       $json_string('/details/error') AS error
FROM fields
WHERE regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
  AND logged_at IS NOT NULL AND message IS NOT NULL
