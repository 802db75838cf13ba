SELECT *, lag(value) OVER (PARTITION BY log_id, counter ORDER BY line_id) AS previous_value
FROM (
    SELECT line_id, log_id, logged_at,
           $log_counter('/details/nulls_dropped') AS nulls_dropped,
           $log_counter('/details/duplicates_dropped') AS duplicates_dropped,
           $log_counter('/details/out_of_bounds_dropped') AS out_of_bounds_dropped
    FROM $log_records WHERE message = 'Transformation complete'
) UNPIVOT (value FOR counter IN (nulls_dropped, duplicates_dropped, out_of_bounds_dropped))
QUALIFY value::HUGEINT * 100 > previous_value::HUGEINT * 105
