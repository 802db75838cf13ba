WITH accepted AS (
    SELECT * FROM $versions
    WHERE update_id IS NULL OR (NOT withdrawn AND updated_on IS NOT NULL)
    QUALIFY update_id IS NULL
         OR updated_on = max(updated_on) OVER (
                PARTITION BY incident_id ORDER BY update_id NULLS FIRST)
)
SELECT update_id, incident_id, if(arrest, 'arrest_made', 'arrest_reversed') AS change,
       (updated_on::DATE - occurred_at::DATE)::INT AS days_after
FROM accepted
QUALIFY arrest <> lag(arrest) OVER (PARTITION BY incident_id ORDER BY update_id NULLS FIRST)
