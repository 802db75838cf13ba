WITH earliest AS MATERIALIZED (
    SELECT * FROM $assessed($delivered_records)
    WHERE reason IS NULL AND is_clean
    QUALIFY 1 = row_number() OVER (
        PARTITION BY incident_id ORDER BY received_at, delivery_id, record_no)
)
SELECT * FROM $loaded(earliest)
JOIN (SELECT incident_id, delivery_id FROM earliest) USING (incident_id)
WHERE incident_id NOT IN (SELECT incident_id FROM $clean(incidents))
