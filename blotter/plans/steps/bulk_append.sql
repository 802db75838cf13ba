SELECT * FROM $clean(incidents)
