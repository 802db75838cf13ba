-- The summary by year and type of the input's clean rows.
SELECT year, primary_type, arrest_percentage, incidents AS arrest_count
FROM $with_percentage((
    SELECT incident_year AS year, primary_type, count(*) AS incidents,
           count(*) FILTER (arrest) AS arrests
    FROM $clean($input) GROUP BY ALL
))
