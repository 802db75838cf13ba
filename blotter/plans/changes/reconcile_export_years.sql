WITH sides AS (
    SELECT * EXCLUDE (is_held), bool_or(is_held) AS held, bool_or(NOT is_held) AS exported
    FROM (SELECT *, true AS is_held FROM $clean(incidents)
          UNION ALL SELECT *, false FROM $clean($export_rows))
    GROUP BY ALL
)
SELECT incident_year, count(*) FILTER (held) AS held_rows,
       count(*) FILTER (exported) AS export_rows,
       CASE WHEN export_rows = 0 THEN 'only_held' WHEN held_rows = 0 THEN 'only_exported'
            WHEN held_rows <> export_rows THEN 'count_differs'
            WHEN bool_or(held <> exported) THEN 'content_differs' ELSE 'same' END AS status
FROM sides GROUP BY incident_year
