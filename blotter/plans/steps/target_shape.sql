SELECT 'after' AS moment, true AS table_exists, count(*) AS row_count, 17 AS column_count
FROM $clean(incidents)
UNION ALL SELECT 'before', false, 0, 0
