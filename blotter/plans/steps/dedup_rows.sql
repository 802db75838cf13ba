SELECT DISTINCT * FROM $loaded(incidents)
