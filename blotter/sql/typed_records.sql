-- Records, given as lists of header names and fields, with their typed values and their faults.
WITH headers AS (SELECT list(header ORDER BY place) AS wanted FROM $loaded_columns),
bound AS (
    SELECT *, list_transform(
        list_transform(wanted, lambda name: fields[list_position(names, name)]),
        lambda value: if(value IN (
            '', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ), NULL, value)) AS texts
    FROM (SELECT *, (SELECT wanted FROM headers) AS wanted FROM $input)
), readable AS (
    SELECT *,
        list_transform(texts, lambda t: if(regexp_full_match(t, '\d+'), t, NULL)) AS digits,
        list_transform(texts, lambda t: if(regexp_full_match(t, '-?(\d+\.?\d*|\.\d+)'), t, NULL))
            AS degrees,
        list_transform(texts, lambda t: if(lower(t) IN ('true', 'false'), lower(t) = 'true', NULL))
            AS truths
    FROM bound
), typed AS (
    SELECT * EXCLUDE (digits, degrees, truths),
        try_cast(digits[1] AS BIGINT) AS incident_id,
        texts[2] AS case_number,
        if(regexp_full_match(texts[3], '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M'),
           try_strptime(texts[3], '%m/%d/%Y %I:%M:%S %p'), NULL) AS occurred_at,
        texts[4] AS block,
        texts[5] AS iucr,
        texts[6] AS primary_type,
        texts[7] AS description,
        texts[8] AS location_description,
        truths[9] AS arrest,
        truths[10] AS domestic,
        try_cast(digits[11] AS SMALLINT) AS district,
        texts[12] AS fbi_code,
        try_cast(digits[13] AS BIGINT) AS x_coordinate,
        try_cast(digits[14] AS BIGINT) AS y_coordinate,
        try_cast(digits[15] AS INT) AS incident_year,
        try_cast(degrees[16] AS FLOAT) AS latitude,
        try_cast(degrees[17] AS FLOAT) AS longitude
    FROM readable
), faults AS (
    SELECT *,
        list_filter(wanted, lambda name: NOT list_contains(names, name)) AS absent,
        list_filter(wanted, lambda name, i: texts[i] IS NOT NULL AND list_contains(gaps, own[i]))
            AS unreadable,
        list_filter(wanted, lambda name, i:
            texts[i] IS NULL AND name IN ('ID', 'Arrest', 'Domestic', 'Year')) AS unfilled
    FROM (SELECT *, (SELECT list(name ORDER BY place) FROM $loaded_columns) AS own
          FROM $assessed(typed))
)
SELECT * EXCLUDE (gaps, violations, is_clean),
    CASE WHEN len(absent) > 0 THEN 'missing_column'
         WHEN len(fields) <> len(names) THEN 'field_count'
         WHEN len(unreadable) > 0 THEN 'unreadable_value'
         WHEN len(unfilled) > 0 THEN 'missing_value' END AS reason
FROM faults
