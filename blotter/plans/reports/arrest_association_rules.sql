WITH conditions AS (
    SELECT primary_type, location_description, district, domestic, day_period,
           count(*) AS matches, count(*) FILTER (arrest) AS arrests,
           5 - bit_count(grouping(primary_type, location_description, district, domestic,
                                  day_period)) AS fixed
    FROM (SELECT *, ['night', 'morning', 'afternoon', 'evening'][hour // 6 + 1] AS day_period
          FROM $target(incidents))
    GROUP BY CUBE (primary_type, location_description, district, domestic, day_period)
), with_totals AS (
    SELECT *, max(matches) OVER () AS all_rows, max(arrests) OVER () AS all_arrests FROM conditions
)
SELECT * EXCLUDE (fixed, all_rows, all_arrests), arrests / matches AS confidence,
       confidence / (all_arrests / all_rows) AS lift
FROM with_totals
WHERE fixed BETWEEN 1 AND 3 AND arrests >= 5 AND 1000 * arrests >= all_rows
  AND 2 * arrests * all_rows >= 3 * matches * all_arrests
