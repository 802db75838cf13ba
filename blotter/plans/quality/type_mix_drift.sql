WITH counts AS (
    SELECT district, incident_year, primary_type, count(*) AS n FROM $clean(incidents) GROUP BY ALL
), paired AS (
    SELECT district, incident_year, primary_type,
           (sum(now.n) OVER year)::BIGINT AS incidents,
           (sum(past.n) OVER year)::BIGINT AS previous_incidents,
           coalesce(now.n, 0) AS present, coalesce(past.n, 0) AS former
    FROM counts now
    FULL JOIN (SELECT * REPLACE (incident_year + 1 AS incident_year) FROM counts) past
        USING (district, incident_year, primary_type)
    WINDOW year AS (PARTITION BY district, incident_year)
)
SELECT district, incident_year, incidents, previous_incidents,
       sum(abs(present / incidents - former / previous_incidents)) / 2 AS distance,
       first(primary_type
             ORDER BY abs(present * previous_incidents - former * incidents) DESC, primary_type)
           AS top_type
FROM paired WHERE incidents > 0 AND previous_incidents > 0
GROUP BY ALL
