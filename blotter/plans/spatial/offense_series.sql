WITH crimes AS MATERIALIZED (
    SELECT * FROM $clean(incidents)
    WHERE primary_type IN ('BURGLARY', 'ROBBERY', 'MOTOR VEHICLE THEFT')
), links AS MATERIALIZED (
    SELECT p.incident_id AS a, q.incident_id AS b
    FROM crimes p
    JOIN (SELECT *, occurred_at::DATE + unnest(range(-7, 8))::INT AS day FROM crimes) q
        ON p.primary_type = q.primary_type AND p.occurred_at::DATE = q.day
    WHERE a <> b AND abs(epoch(p.occurred_at - q.occurred_at)) <= 168 * 3600
      AND pow(p.x_coordinate - q.x_coordinate, 2) + pow(p.y_coordinate - q.y_coordinate, 2)
          <= 600 * 600
)
SELECT root AS series_id, primary_type, count(*) AS incidents, count(DISTINCT block) AS blocks,
       count(*) FILTER (arrest) AS arrests, min(occurred_at) AS first_at,
       max(occurred_at) AS last_at
FROM crimes JOIN $components(links) ON node = incident_id
GROUP BY ALL
