WITH joined AS (
    SELECT i.*, c.primary_type AS code_type, b.district AS beat_district,
           regexp_extract(location_text, '^\((-?\d+(?:\.\d+)?), (-?\d+(?:\.\d+)?)\)\z',
                          ['north', 'east']) AS stated
    FROM incidents i LEFT JOIN offense_codes c USING (iucr) LEFT JOIN beat_areas b USING (beat)
), tested AS (
    SELECT incident_id,
           incident_year <> year(occurred_at) AS year_mismatch,
           updated_on < occurred_at AS updated_before_occurred,
           iucr IS NOT NULL AND code_type IS NULL AS unknown_code,
           primary_type <> code_type AS code_type_mismatch,
           beat IS NOT NULL AND beat_district IS NULL AS unknown_beat,
           district <> beat_district AS beat_district_mismatch,
           NOT isnan(latitude) AND abs(try_cast(stated.north AS DOUBLE) - latitude) > 0.001
           OR NOT isnan(longitude) AND abs(try_cast(stated.east AS DOUBLE) - longitude) > 0.001
               AS location_mismatch
    FROM joined
)
SELECT DISTINCT incident_id, problem
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (incident_id)) INTO NAME problem VALUE found)
WHERE found
