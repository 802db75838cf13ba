-- The row counts of the four tables after a finished run, or nothing if the export is rejected.
WITH crimes AS MATERIALIZED $target($export_rows)
SELECT * FROM (
    SELECT 'crimes' AS table_name, count(*) AS row_count FROM crimes
    UNION ALL SELECT 'crimes_by_year', count(DISTINCT (incident_year, primary_type)) FROM crimes
    UNION ALL SELECT 'crimes_by_district', count(DISTINCT (month, district)) FROM crimes
    UNION ALL SELECT 'arrest_rate', count(DISTINCT primary_type) FROM crimes
) WHERE $export_passes
