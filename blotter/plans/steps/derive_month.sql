SELECT incident_id, month FROM $with_calendar(incidents)
