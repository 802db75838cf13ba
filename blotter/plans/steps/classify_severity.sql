SELECT incident_id, primary_type, severity FROM $with_severity(incidents)
