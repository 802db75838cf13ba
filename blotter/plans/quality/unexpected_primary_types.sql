SELECT primary_type, count(*) AS row_count, count(DISTINCT incident_id) AS incident_count,
       min(incident_id) AS first_incident_id
FROM incidents ANTI JOIN known_types USING (primary_type)
WHERE primary_type IS NOT NULL
GROUP BY ALL
