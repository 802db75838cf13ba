WITH held AS (
    SELECT incident_year, count(*) AS size, count(*) FILTER (arrest) AS arrests
    FROM $clean(incidents) GROUP BY ALL
), fresh AS (
    SELECT incident_year, count(*) AS size, count(*) FILTER (arrest) AS arrests
    FROM $clean($export_rows) GROUP BY ALL
)
SELECT incident_year,
       CASE WHEN fresh.size IS NULL THEN 'kept' WHEN held.size IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       coalesce(held.size, 0) AS rows_before, coalesce(fresh.size, held.size) AS rows_after,
       coalesce(fresh.arrests, held.arrests) AS arrests_after
FROM held FULL JOIN fresh USING (incident_year)
