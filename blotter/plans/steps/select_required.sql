SELECT * FROM $loaded(incidents)
