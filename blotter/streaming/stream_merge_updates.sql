SELECT incident_id, case_number, occurred_at, primary_type, arrest, district, x_coordinate,
       y_coordinate, updated_on, update_id
FROM $current_state($versions)
