SELECT primary_type, arrest_percentage,
       (row_number() OVER (ORDER BY arrests / incidents DESC, primary_type))::INT AS position
FROM $with_percentage((
    SELECT primary_type, count(*) AS incidents, count(*) FILTER (arrest) AS arrests
    FROM $clean(incidents) GROUP BY ALL
))
