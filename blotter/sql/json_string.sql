-- An expression: the string at the input path of the JSON value "entry", or null.
if(json_type(entry, $input) = 'VARCHAR', json_extract_string(entry, $input), NULL)
