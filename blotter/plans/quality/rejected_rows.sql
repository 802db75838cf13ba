WITH counted AS (
    SELECT incident_id, gaps, violations, count(*) AS copies FROM $assessed(incidents) GROUP BY ALL
)
SELECT incident_id, 'missing_value' AS reason, copies AS rows_dropped,
       array_to_string(gaps, ',') AS missing_columns
FROM counted WHERE len(gaps) > 0
UNION ALL
SELECT incident_id, 'duplicate', copies - 1, NULL FROM counted WHERE len(gaps) = 0 AND copies > 1
UNION ALL
SELECT incident_id, 'out_of_bounds', 1, NULL FROM counted WHERE len(gaps) = 0 AND violations > 0
