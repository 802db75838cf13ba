WITH batches AS MATERIALIZED (
    SELECT 'A' AS batch, * FROM $target(incidents)
    UNION ALL SELECT 'B', * FROM $target(incident_updates)
), attempts (attempt, loaded, summarized) AS (
    VALUES (1, 'A', 'A'), (2, 'A', 'A'), (3, 'AB', 'AB'),
           (4, 'AB', 'AB'), (5, 'B', 'AB'), (6, 'B', 'B')
), sizes AS (
    SELECT attempt,
           (SELECT count(*) FROM batches WHERE contains(loaded, batch)) AS held,
           count(batch) AS counted,
           count(DISTINCT (incident_year, primary_type)) FILTER (batch IS NOT NULL) AS years,
           count(DISTINCT (month, district)) FILTER (batch IS NOT NULL) AS districts,
           count(DISTINCT primary_type) AS types
    FROM attempts LEFT JOIN batches ON contains(summarized, batch)
    GROUP BY attempt, loaded
)
SELECT attempt,
       unnest(['crimes', 'crimes_by_year', 'crimes_by_district', 'arrest_rate']) AS table_name,
       unnest([held, years, districts, types]) AS row_count,
       unnest([held, counted, counted, NULL]) AS incidents
FROM sizes
