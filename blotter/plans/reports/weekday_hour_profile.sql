WITH week AS (
    SELECT ['violent', 'property', 'other'][slot // 168 + 1] AS severity,
           dayname(DATE '2024-01-01' + (slot // 24)::INT) AS day_name, (slot % 24)::INT AS hour
    FROM range(504) AS slots(slot)
)
SELECT severity, day_name, hour, incidents,
       incidents / nullif(sum(incidents) OVER (PARTITION BY severity), 0) AS share,
       arrest_percentage
FROM $with_percentage((
    SELECT severity, day_name, hour, count(arrest) AS incidents, count(*) FILTER (arrest) AS arrests
    FROM week LEFT JOIN $target(incidents) USING (severity, day_name, hour) GROUP BY ALL
))
