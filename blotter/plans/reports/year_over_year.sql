WITH counts AS (
    SELECT primary_type, incident_year, count(*) AS n FROM $clean(incidents) GROUP BY ALL
), years AS (
    SELECT primary_type,
           unnest(generate_series(min(incident_year), max(incident_year)))::INT AS incident_year
    FROM counts GROUP BY primary_type
), series AS (
    SELECT primary_type, incident_year, coalesce(n, 0) AS incidents,
           lag(coalesce(n, 0)) OVER (PARTITION BY primary_type ORDER BY incident_year)
               AS previous_incidents
    FROM years LEFT JOIN counts USING (primary_type, incident_year)
)
SELECT *, (incidents - previous_incidents) / nullif(previous_incidents, 0) AS growth,
       (rank() OVER (PARTITION BY incident_year ORDER BY incidents DESC))::INT AS rank_in_year
FROM series
