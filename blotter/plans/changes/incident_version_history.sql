WITH changes AS (
    SELECT * FROM $versions
    QUALIFY (primary_type, arrest, district, withdrawn) IS DISTINCT FROM
        lag((primary_type, arrest, district, withdrawn)) OVER (
            PARTITION BY incident_id ORDER BY updated_on NULLS FIRST, update_id NULLS FIRST)
)
SELECT incident_id, (row_number() OVER in_order)::INT AS version_no,
       primary_type, arrest, district, withdrawn,
       updated_on AS valid_from, lead(updated_on) OVER in_order AS valid_to,
       lead(incident_id) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY incident_id ORDER BY updated_on NULLS FIRST, update_id NULLS FIRST)
