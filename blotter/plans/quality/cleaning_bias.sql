SELECT incident_year, primary_type,
       count(*) FILTER (is_clean) AS kept,
       count(*) FILTER (NOT is_clean) AS dropped,
       avg(arrest::INT) FILTER (is_clean) AS kept_arrest_rate,
       avg(arrest::INT) FILTER (NOT is_clean) AS dropped_arrest_rate,
       avg(arrest::INT) AS overall_arrest_rate
FROM $assessed((SELECT DISTINCT * FROM incidents))
GROUP BY ALL
