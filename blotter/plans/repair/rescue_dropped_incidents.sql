WITH unclean AS MATERIALIZED (
    SELECT DISTINCT * FROM $loaded((SELECT * FROM $assessed(incidents) WHERE NOT is_clean))
), placed AS MATERIALIZED (
    SELECT * FROM unclean ANTI JOIN $block_positions USING (incident_id)
    UNION ALL BY NAME
    SELECT u.* EXCLUDE (x_coordinate, y_coordinate, latitude, longitude),
           p.* EXCLUDE (incident_id, donors)
    FROM unclean u JOIN $block_positions p USING (incident_id)
), repaired AS (
    SELECT p.* REPLACE (
        coalesce(p.district, located_district) AS district,
        coalesce(p.primary_type, c.primary_type) AS primary_type,
        coalesce(p.description, c.description) AS description,
        coalesce(p.fbi_code, c.fbi_code) AS fbi_code
    )
    FROM placed p
    LEFT JOIN $located(placed) USING (incident_id)
    LEFT JOIN offense_codes c USING (iucr)
)
SELECT r.*, concat_ws(',',
    if(u.primary_type IS NULL, 'primary_type', NULL),
    if(u.description IS NULL, 'description', NULL),
    if(u.district IS NULL, 'district', NULL),
    if(u.fbi_code IS NULL, 'fbi_code', NULL),
    if(u.x_coordinate IS DISTINCT FROM r.x_coordinate, 'x_coordinate', NULL),
    if(u.y_coordinate IS DISTINCT FROM r.y_coordinate, 'y_coordinate', NULL),
    if(u.latitude IS DISTINCT FROM r.latitude, 'latitude', NULL),
    if(u.longitude IS DISTINCT FROM r.longitude, 'longitude', NULL)
) AS repaired_columns
FROM $clean(repaired) r JOIN unclean u USING (incident_id)
