WITH crimes AS MATERIALIZED $clean(incidents),
pairs AS (
    SELECT later.incident_id, count(*) AS forerunners,
           first(earlier.incident_id ORDER BY earlier.occurred_at DESC, earlier.incident_id)
               AS latest_forerunner_id
    FROM crimes later
    JOIN (SELECT *, occurred_at::DATE + unnest(range(8))::INT AS day FROM crimes) earlier
        ON earlier.primary_type = later.primary_type AND earlier.day = later.occurred_at::DATE
    WHERE earlier.occurred_at < later.occurred_at
      AND earlier.occurred_at >= later.occurred_at - INTERVAL 168 HOURS
      AND pow(later.x_coordinate - earlier.x_coordinate, 2)
          + pow(later.y_coordinate - earlier.y_coordinate, 2) <= 600 * 600
    GROUP BY ALL
)
SELECT incident_id, coalesce(forerunners, 0) AS forerunners, latest_forerunner_id
FROM crimes LEFT JOIN pairs USING (incident_id)
