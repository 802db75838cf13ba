WITH cells AS (
    SELECT floor(x_coordinate / 1000)::BIGINT AS cell_x,
           floor(y_coordinate / 1000)::BIGINT AS cell_y, count(*) AS incidents
    FROM $clean(incidents) GROUP BY ALL
), around AS (
    SELECT c.*, sum(o.incidents)::BIGINT AS nearby_incidents
    FROM cells c JOIN cells o
        ON o.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1 AND abs(o.cell_y - c.cell_y) <= 1
    GROUP BY ALL
), area AS (
    SELECT *, (max(cell_x) OVER () - min(cell_x) OVER () + 1)::DOUBLE
              * (max(cell_y) OVER () - min(cell_y) OVER () + 1) AS n,
           sum(incidents) OVER () / n AS mean,
           sqrt(sum(incidents * incidents) OVER () / n - mean * mean) AS deviation
    FROM around
)
SELECT cell_x, cell_y, incidents, nearby_incidents,
       CASE WHEN n > 9 AND deviation > 0
            THEN (nearby_incidents - 9 * mean) / (deviation * sqrt((9 * n - 81) / (n - 1)))
       END AS z_score
FROM area
