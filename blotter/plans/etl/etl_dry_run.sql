WITH records AS MATERIALIZED $export_records,
measured AS MATERIALIZED $findings(records),
headers AS (SELECT $csv_fields(line_text) AS names FROM extract_lines WHERE line_no = 1),
present AS (
    SELECT name, NOT EXISTS (SELECT 1 FROM headers WHERE NOT list_contains(names, header)) AS found
    FROM $loaded_columns
)
SELECT * FROM (
    SELECT * FROM measured
    UNION ALL SELECT 'required_column', name, found::INT, found FROM present
    UNION ALL SELECT rule, unnest(['month', 'day_name', 'hour']), observed, passed
              FROM measured WHERE rule = 'null_rate' AND subject = 'occurred_at'
)
WHERE NOT EXISTS (SELECT 1 FROM records WHERE reason IS NOT NULL)
