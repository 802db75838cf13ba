SELECT incident_id, hour FROM $with_calendar(incidents)
