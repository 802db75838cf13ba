SELECT * FROM $stored_summaries($export_rows) WHERE $export_passes
