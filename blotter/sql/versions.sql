-- The distinct versions of all incidents, held rows and messages alike.
SELECT DISTINCT * FROM (
    SELECT *, false AS withdrawn FROM incidents UNION ALL BY NAME SELECT * FROM incident_updates
)
