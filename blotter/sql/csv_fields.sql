-- An expression: the unquoted fields of the input CSV record.
list_transform(
    regexp_extract_all(',' || $input, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))
