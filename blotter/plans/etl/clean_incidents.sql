SELECT * FROM $target(incidents)
