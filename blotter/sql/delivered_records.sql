-- Every delivered record, typed.
SELECT * FROM $typed_records((
    SELECT delivery_id, received_at, record_no::INT AS record_no, names,
           $csv_fields(record) AS fields
    FROM (SELECT delivery_id, received_at, names, unnest(records[2:]) AS record,
                 generate_subscripts(records[2:], 1) AS record_no
          FROM $delivered_files)
))
