WITH kept AS (
    SELECT * FROM $assessed(incidents)
    WHERE NOT list_has_any(gaps, ['case_number', 'occurred_at', 'primary_type', 'latitude',
                                  'longitude'])
    QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY incident_id) = 1 AND violations = 0
)
SELECT * REPLACE (
    $standard_text(case_number) AS case_number,
    $standard_text(block) AS block,
    $standard_text(iucr) AS iucr,
    $standard_text(primary_type) AS primary_type,
    $standard_text(description) AS description,
    $standard_text(location_description) AS location_description,
    $standard_text(fbi_code) AS fbi_code
)
FROM $with_severity($with_time_features($loaded(kept)))
