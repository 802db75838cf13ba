WITH daily AS (
    SELECT district, occurred_at::DATE AS day, count(*) AS incidents
    FROM $clean(incidents) GROUP BY ALL
), baselines AS (
    SELECT d.*, coalesce(sum(b.incidents), 0) AS total,
           28 * coalesce(sum(b.incidents * b.incidents), 0) - total * total AS spread
    FROM daily d
    LEFT JOIN daily b ON b.district = d.district AND b.day BETWEEN d.day - 28 AND d.day - 1
    WHERE d.incidents >= 3 AND d.day >= (SELECT min(day) + 28 FROM daily)
    GROUP BY d.district, d.day, d.incidents
)
SELECT district, day, incidents, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_stddev
FROM baselines
WHERE 28 * incidents > total AND (28 * incidents - total) * (28 * incidents - total) > 9 * spread
