WITH states AS (
    SELECT * FROM (
        SELECT *, unnest(['2026-01-01', '2026-02-01', '2026-03-01', '2026-04-01'])::DATE AS known_on
        FROM $assessed($versions)
    )
    WHERE received_at IS NULL OR received_at < known_on
    QUALIFY 1 = row_number() OVER (PARTITION BY known_on, incident_id
                                   ORDER BY updated_on DESC NULLS LAST, update_id DESC NULLS LAST)
)
SELECT * FROM $with_percentage((
    SELECT known_on, primary_type, count(*) AS incidents, count(*) FILTER (arrest) AS arrests
    FROM states WHERE is_clean AND NOT withdrawn GROUP BY ALL
))
