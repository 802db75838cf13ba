-- Every record of the export, typed.
SELECT * FROM $typed_records((
    SELECT line.line_id, $csv_fields(head.line_text) AS names, $csv_fields(line.line_text) AS fields
    FROM extract_lines line JOIN extract_lines head USING (file_id)
    WHERE head.line_no = 1 AND line.line_no > 1 AND line.line_text <> ''
))
