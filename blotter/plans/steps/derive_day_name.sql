SELECT incident_id, day_name FROM $with_calendar(incidents)
