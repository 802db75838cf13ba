SELECT incident_year, district, severity, count(*) AS incidents,
       count(DISTINCT case_number) AS cases, count(*) FILTER (arrest) AS arrests,
       count(*) FILTER (domestic) AS domestic_incidents
FROM $target(incidents)
GROUP BY CUBE (incident_year, district, severity)
HAVING count(*) > 0
