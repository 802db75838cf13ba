SELECT * FROM $target($export_rows)
