-- The input with each row's missing loaded columns, its box violations, and whether it is clean.
SELECT *,
       list_filter([
           if(incident_id IS NULL, 'incident_id', NULL),
           if(case_number IS NULL, 'case_number', NULL),
           if(occurred_at IS NULL, 'occurred_at', NULL),
           if(block IS NULL, 'block', NULL),
           if(iucr IS NULL, 'iucr', NULL),
           if(primary_type IS NULL, 'primary_type', NULL),
           if(description IS NULL, 'description', NULL),
           if(location_description IS NULL, 'location_description', NULL),
           if(arrest IS NULL, 'arrest', NULL),
           if(domestic IS NULL, 'domestic', NULL),
           if(district IS NULL, 'district', NULL),
           if(fbi_code IS NULL, 'fbi_code', NULL),
           if(x_coordinate IS NULL, 'x_coordinate', NULL),
           if(y_coordinate IS NULL, 'y_coordinate', NULL),
           if(incident_year IS NULL, 'incident_year', NULL),
           if(latitude IS NULL OR isnan(latitude), 'latitude', NULL),
           if(longitude IS NULL OR isnan(longitude), 'longitude', NULL)
       ], lambda gap: gap IS NOT NULL) AS gaps,
       if(NOT isnan(latitude) AND latitude NOT BETWEEN '41.6'::FLOAT AND '42.1'::FLOAT, 1, 0)
       + if(NOT isnan(longitude)
            AND abs(longitude) NOT BETWEEN '87.5'::FLOAT AND '87.9'::FLOAT, 1, 0) AS violations,
       len(gaps) = 0 AND violations = 0 AS is_clean
FROM $input
