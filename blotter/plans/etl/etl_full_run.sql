SELECT * FROM $target($export_rows) WHERE $export_passes
