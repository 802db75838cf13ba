SELECT * FROM $with_time_features((SELECT incident_id, occurred_at, incident_year FROM incidents))
