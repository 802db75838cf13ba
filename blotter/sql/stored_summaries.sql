-- The rows of all three summaries of the input's clean rows.
WITH crimes AS MATERIALIZED $target($input)
SELECT summary, year, month, district, primary_type, arrest_percentage, arrest_count
FROM (
    SELECT 'crimes_by_year' AS summary, * FROM $yearly_summary(crimes)
    UNION ALL BY NAME
    SELECT 'crimes_by_district' AS summary, month, district, count(*) AS arrest_count
    FROM crimes GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'arrest_rate' AS summary, primary_type, arrest_percentage
    FROM $with_percentage((
        SELECT primary_type, count(*) AS incidents, count(*) FILTER (arrest) AS arrests
        FROM crimes GROUP BY ALL
    ))
)
