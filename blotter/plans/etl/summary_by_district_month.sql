SELECT month, district, count(*) AS arrest_count FROM $target(incidents) GROUP BY ALL
