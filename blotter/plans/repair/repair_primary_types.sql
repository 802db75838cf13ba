-- DuckDB counts edits in bytes, so each character outside ASCII is replaced by a single one.
WITH suspects AS (
    SELECT DISTINCT incident_id, primary_type,
           if(length(iucr) < 4, lpad(iucr, 4, '0'), iucr) AS padded,
           regexp_replace(trim(regexp_replace(upper(primary_type), '[\s\v\x{A0}]+', ' ', 'g'), ' '),
                          '[^\x00-\x7F]', '?', 'g') AS tidied
    FROM incidents ANTI JOIN known_types USING (primary_type)
), repairs AS (
    SELECT *,
        (SELECT k.primary_type FROM known_types k WHERE levenshtein(tidied, k.primary_type) <= 2
         ORDER BY levenshtein(tidied, k.primary_type), k.primary_type LIMIT 1) AS nearest,
        (SELECT c.primary_type FROM offense_codes c WHERE c.iucr = padded) AS coded
    FROM suspects
)
SELECT incident_id, primary_type, coalesce(nearest, coded) AS repaired_type,
       CASE WHEN nearest = tidied THEN 'spelling' WHEN nearest IS NOT NULL THEN 'nearest'
            WHEN coded IS NOT NULL THEN 'code' ELSE 'none' END AS method
FROM repairs
