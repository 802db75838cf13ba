-- Each delivered file with the texts of its records, header first, and the header's names.
SELECT *, coalesce($csv_fields(records[1]), []) AS names
FROM (
    SELECT *, regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', ''),
                                 '(?:"[^"]*"|[^\r\n]|\r[^\n])+') AS records
    FROM delivery_files
)
