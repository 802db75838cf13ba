SELECT * FROM $stored_summaries(incidents)
