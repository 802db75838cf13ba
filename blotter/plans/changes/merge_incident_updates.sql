SELECT incident_id, case_number, occurred_at, block, iucr, primary_type, description,
       location_description, arrest, domestic, district, fbi_code, x_coordinate, y_coordinate,
       incident_year, latitude, longitude, updated_on, update_id
FROM $current_state($versions)
