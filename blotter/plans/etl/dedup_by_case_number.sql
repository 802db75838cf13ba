SELECT *, count(*) OVER (PARTITION BY case_number) - 1 AS rows_dropped
FROM $loaded(incidents)
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY incident_id) = 1
