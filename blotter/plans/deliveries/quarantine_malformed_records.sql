SELECT delivery_id, record_no, reason,
       CASE reason WHEN 'missing_column' THEN absent[1]
                   WHEN 'unreadable_value' THEN unreadable[1]
                   WHEN 'missing_value' THEN unfilled[1] END AS column_name
FROM $delivered_records
WHERE reason IS NOT NULL
