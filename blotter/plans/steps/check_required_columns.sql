SELECT 'required_column' AS rule, name AS subject, (column_name IS NOT NULL)::DOUBLE AS observed,
       1::DOUBLE AS threshold, column_name IS NOT NULL AS passed
FROM $loaded_columns LEFT JOIN (DESCRIBE incidents) ON column_name = name
