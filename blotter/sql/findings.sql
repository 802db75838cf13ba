-- What the date, box, type and null rules observe on the input.
WITH judged AS MATERIALIZED $assessed($input)
SELECT 'date_range' AS rule, 'early' AS subject,
       (count(*) FILTER (occurred_at < '2001-01-01'))::DOUBLE AS observed,
       observed = 0 AND count(occurred_at) > 0 AS passed
FROM judged
UNION ALL
SELECT 'date_range', 'late', count(*) FILTER (occurred_at > '2026-04-01') AS observed,
       observed = 0 AND count(occurred_at) > 0
FROM judged
UNION ALL
SELECT 'bounding_box', 'all', 100 * sum(violations) / nullif(count(*), 0) AS observed,
       coalesce(observed < 1, false)
FROM judged
UNION ALL
SELECT 'type_present', primary_type, count(is_clean), count(is_clean) > 0
FROM known_types LEFT JOIN judged USING (primary_type) GROUP BY primary_type
UNION ALL
SELECT 'null_rate', name, rate, coalesce(rate < 0.05, false)
FROM (
    SELECT name, count(gap) / (SELECT nullif(count(*), 0) FROM judged) AS rate
    FROM $loaded_columns LEFT JOIN (SELECT unnest(gaps) AS gap FROM judged) ON gap = name
    GROUP BY name
)
