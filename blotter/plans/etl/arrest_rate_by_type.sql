SELECT primary_type, arrest_percentage
FROM $with_percentage((
    SELECT primary_type, count(*) AS incidents, count(*) FILTER (arrest) AS arrests
    FROM $clean(incidents) GROUP BY ALL
))
