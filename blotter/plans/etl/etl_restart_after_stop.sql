SELECT attempt, table_name,
       CASE sign(attempt - finished_in) WHEN -1 THEN 'absent' WHEN 0 THEN 'written' ELSE 'kept' END
           AS state,
       if(attempt < finished_in, 0, row_count) AS row_count
FROM (
    SELECT *, unnest([1, 2, 3]) AS attempt,
           if(table_name IN ('crimes', 'crimes_by_year'), 2, 3) AS finished_in
    FROM $table_sizes
)
