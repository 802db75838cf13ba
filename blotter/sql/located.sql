-- The beat and district in which each incident of the input lies.
WITH points AS (
    SELECT DISTINCT incident_id, district, x_coordinate AS x, y_coordinate AS y FROM $input
    WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL
), edges AS (
    SELECT beat, district, unnest(corners) AS a, unnest(corners[2:] || corners[:1]) AS b
    FROM beat_areas
    WHERE len(corners) >= 3 AND len(list_filter(corners, lambda c: c.x + c.y IS NULL)) = 0
), sides AS (
    SELECT incident_id, beat, e.district, x, y, a, b,
           (b.x - a.x)::HUGEINT * (y - a.y) - (b.y - a.y)::HUGEINT * (x - a.x) AS side
    FROM points JOIN edges e ON y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)
), homes AS (
    SELECT incident_id, beat, district FROM sides GROUP BY incident_id, beat, district
    HAVING bool_or(side = 0 AND x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x))
        OR count(*) FILTER ((a.y > y) <> (b.y > y) AND (side > 0) = (b.y > a.y)) % 2 = 1
    QUALIFY beat = min(beat) OVER (PARTITION BY incident_id)
)
SELECT incident_id, beat AS located_beat, h.district AS located_district,
       CASE WHEN beat IS NULL THEN 'outside' WHEN p.district IS NULL THEN 'supplied'
            WHEN p.district = h.district THEN 'match' ELSE 'mismatch' END AS status
FROM points p LEFT JOIN homes h USING (incident_id)
