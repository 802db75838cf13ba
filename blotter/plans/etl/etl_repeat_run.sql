SELECT unnest([1, 2]) AS run_no, table_name,
       unnest([if(table_name = 'crimes', 'exported', 'created'), 'skipped']) AS result, row_count
FROM $table_sizes
