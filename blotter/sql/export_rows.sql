-- The well-formed records of the export.
SELECT * FROM $loaded((SELECT * FROM $export_records WHERE reason IS NULL))
