WITH new_rows AS MATERIALIZED $export_rows,
old_rows AS (
    SELECT DISTINCT * REPLACE (if(isnan(latitude), NULL, latitude) AS latitude,
                               if(isnan(longitude), NULL, longitude) AS longitude)
    FROM $loaded(incidents)
    WHERE incident_year IN (SELECT incident_year FROM new_rows)
       OR incident_id IN (SELECT incident_id FROM new_rows)
), cells AS (
    SELECT DISTINCT * FROM (
        SELECT incident_id AS id, COLUMNS(*)::VARCHAR FROM (FROM new_rows UNION FROM old_rows)
    ) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))
), differences AS (
    SELECT id, name, place FROM cells JOIN $loaded_columns USING (name)
    WHERE id IN (SELECT incident_id FROM old_rows)
    GROUP BY ALL HAVING count(*) > 1
)
SELECT id AS incident_id, 'changed' AS change,
       string_agg(name, ',' ORDER BY place) AS changed_columns
FROM differences GROUP BY id
UNION SELECT incident_id, 'added', NULL FROM new_rows ANTI JOIN old_rows USING (incident_id)
UNION SELECT incident_id, 'removed', NULL FROM old_rows ANTI JOIN new_rows USING (incident_id)
