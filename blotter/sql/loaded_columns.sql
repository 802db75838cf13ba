-- The 17 loaded columns with their CSV headers, in published order.
SELECT * FROM (VALUES
    (1, 'incident_id', 'ID'),
    (2, 'case_number', 'Case Number'),
    (3, 'occurred_at', 'Date'),
    (4, 'block', 'Block'),
    (5, 'iucr', 'IUCR'),
    (6, 'primary_type', 'Primary Type'),
    (7, 'description', 'Description'),
    (8, 'location_description', 'Location Description'),
    (9, 'arrest', 'Arrest'),
    (10, 'domestic', 'Domestic'),
    (11, 'district', 'District'),
    (12, 'fbi_code', 'FBI Code'),
    (13, 'x_coordinate', 'X Coordinate'),
    (14, 'y_coordinate', 'Y Coordinate'),
    (15, 'incident_year', 'Year'),
    (16, 'latitude', 'Latitude'),
    (17, 'longitude', 'Longitude')
) AS loaded(place, name, header)
