WITH days AS (
    SELECT received_at::DATE AS day, count(*) AS messages,
           count(*) FILTER (occurred_at < '2001-01-01' OR occurred_at > received_at) AS bad_dates,
           sum(violations)::BIGINT AS box_violations,
           count(primary_type) FILTER (primary_type NOT IN (FROM known_types)) AS unknown_types,
           coalesce(list_max(map_values(list_histogram(flatten(list(gaps))))), 0) / count(*)
               AS worst_null_rate
    FROM $assessed((SELECT DISTINCT * FROM incident_updates))
    GROUP BY day
)
SELECT *, bad_dates = 0 AND 100 * box_violations < messages AND worst_null_rate < 0.05 AS passed
FROM days
