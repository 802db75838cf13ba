WITH cells AS (
    SELECT incident_year, floor(x_coordinate / 500)::BIGINT AS cell_x,
           floor(y_coordinate / 500)::BIGINT AS cell_y, count(*) AS incidents,
           min(incident_id) AS node
    FROM $clean(incidents) GROUP BY ALL
), dense AS MATERIALIZED (
    SELECT * FROM cells WINDOW year AS (PARTITION BY incident_year)
    QUALIFY incidents * count(*) OVER year >= 2 * sum(incidents) OVER year
), links AS MATERIALIZED (
    SELECT p.node AS a, q.node AS b FROM dense p JOIN dense q USING (incident_year)
    WHERE abs(p.cell_x - q.cell_x) <= 1 AND abs(p.cell_y - q.cell_y) <= 1
)
SELECT incident_year, cell_x, cell_y, incidents, root AS region_id,
       count(*) OVER region AS region_cells,
       (sum(incidents) OVER region)::BIGINT AS region_incidents
FROM dense JOIN $components(links) USING (node)
WINDOW region AS (PARTITION BY root)
