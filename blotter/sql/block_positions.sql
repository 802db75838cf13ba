-- The held incidents that lack part of their position, each with that of its block.
WITH held AS (
    SELECT *, list_has_any(gaps, ['x_coordinate', 'y_coordinate', 'latitude', 'longitude']) AS needy
    FROM $assessed((SELECT DISTINCT * FROM incidents))
), medians AS (
    SELECT block, count(*) AS donors,
           list_sort(list(x_coordinate))[(donors + 1) // 2] AS x_coordinate,
           list_sort(list(y_coordinate))[(donors + 1) // 2] AS y_coordinate,
           list_sort(list(latitude))[(donors + 1) // 2] AS latitude,
           list_sort(list(longitude))[(donors + 1) // 2] AS longitude
    FROM held WHERE NOT needy AND violations = 0 GROUP BY block
)
SELECT incident_id, coalesce(donors, 0) AS donors, m.* EXCLUDE (block, donors)
FROM held LEFT JOIN medians m USING (block)
WHERE needy
