SELECT line_id, log_id, logged_at, $json_string('/segment') AS segment,
       $json_string('/level') AS level, message, stage, event, duration_seconds,
       $log_counter('/details/nulls_dropped') AS nulls_dropped,
       $log_counter('/details/duplicates_dropped') AS duplicates_dropped,
       $log_counter('/details/columns_standardized') AS columns_standardized,
       $log_counter('/details/out_of_bounds_dropped') AS out_of_bounds_dropped,
       result, error
FROM $log_records
