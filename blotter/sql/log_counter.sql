-- An expression: the digits at the input path of the JSON value "entry", as a number.
try_cast(regexp_extract($json_string($input), '^\d+\z') AS BIGINT)
