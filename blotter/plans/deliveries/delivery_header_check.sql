SELECT delivery_id, len(names)::INT AS column_count,
       coalesce(array_to_string(list_filter(wanted, lambda h: h NOT IN names), '|'), '')
           AS missing_columns,
       coalesce(array_to_string(standard, '|'), '') AS standard_names,
       list_unique(standard) < len(standard) AS names_collide
FROM (
    SELECT *, list_transform(names, lambda given: $standard_text(given)) AS standard,
           (SELECT list(header ORDER BY place) FROM $loaded_columns) AS wanted
    FROM $delivered_files
)
