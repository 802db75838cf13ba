SELECT line_id, fields[list_position(names, 'Date')] AS date_text, occurred_at,
       if(occurred_at IS NULL, NULL, try_strptime(date_text[:-4], '%m/%d/%Y %H:%M:%S'))
           AS ignoring_meridiem
FROM $export_records
