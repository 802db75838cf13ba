WITH delivered AS MATERIALIZED $assessed($delivered_records),
measured AS (
    SELECT delivery_id, count(*) AS size, count(reason) AS malformed, min(occurred_at) AS earliest,
           max(occurred_at) AS latest, sum(violations) AS violations,
           count(primary_type) FILTER (primary_type NOT IN (FROM known_types)) AS unknown_types,
           list_max(map_values(list_histogram(flatten(list(gaps))))) AS most_missing
    FROM delivered GROUP BY delivery_id
)
SELECT delivery_id, coalesce(size, 0) AS records, CASE
    WHEN delivery_id > min(delivery_id) OVER (PARTITION BY file_text) THEN 'resent'
    WHEN NOT list_has_all(names, (SELECT list(header) FROM $loaded_columns)) THEN 'missing_column'
    WHEN size IS NULL THEN 'no_records'
    WHEN malformed > 0 THEN 'malformed'
    WHEN earliest IS NULL OR earliest < '2001-01-01' OR latest > '2026-04-01' THEN 'date_range'
    WHEN 100 * violations >= size THEN 'bounding_box'
    WHEN unknown_types > 0 THEN 'unknown_type'
    WHEN 20 * most_missing >= size THEN 'null_rate'
    ELSE 'accepted' END AS verdict
FROM $delivered_files LEFT JOIN measured USING (delivery_id)
