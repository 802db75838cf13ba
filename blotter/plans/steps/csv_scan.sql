SELECT texts[1] AS incident_id, texts[2] AS case_number, texts[3] AS occurred_at, texts[4] AS block,
       texts[5] AS iucr, texts[6] AS primary_type, texts[7] AS description,
       texts[8] AS location_description, texts[9] AS arrest, texts[10] AS domestic,
       texts[11] AS district, texts[12] AS fbi_code, texts[13] AS x_coordinate,
       texts[14] AS y_coordinate, texts[15] AS incident_year, texts[16] AS latitude,
       texts[17] AS longitude
FROM $export_records
