WITH records AS MATERIALIZED $export_records
SELECT * FROM $with_calendar($loaded(records))
WHERE NOT EXISTS (SELECT 1 FROM records WHERE reason IS NOT NULL)
