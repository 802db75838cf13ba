WITH judged AS MATERIALIZED $assessed(incidents),
slices AS (
    SELECT incident_year, district, count(*) AS row_count, sum(len(gaps))::BIGINT AS null_cells,
           count(*) - count(DISTINCT incident_id) AS duplicate_rows,
           sum(violations)::BIGINT AS box_violations
    FROM judged GROUP BY ALL
), worst AS (
    SELECT incident_year, district, name, count(*) AS missing
    FROM (SELECT incident_year, district, unnest(gaps) AS name FROM judged)
    JOIN $loaded_columns USING (name)
    GROUP BY incident_year, district, name, place
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_year, district ORDER BY missing DESC, place)
)
SELECT s.*, name AS worst_column, coalesce(missing, 0) / row_count AS worst_null_rate,
       20 * coalesce(missing, 0) < row_count AND 100 * box_violations < row_count AS passed
FROM slices s
LEFT JOIN worst w
    ON s.incident_year = w.incident_year AND s.district IS NOT DISTINCT FROM w.district
