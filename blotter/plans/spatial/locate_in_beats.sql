SELECT * FROM $located(incidents)
