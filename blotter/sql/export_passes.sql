-- One value: whether the export is well-formed and meets every quality rule.
WITH records AS MATERIALIZED $export_records
SELECT bool_and(passed) AND NOT EXISTS (SELECT 1 FROM records WHERE reason IS NOT NULL)
FROM $findings(records)
