SELECT * FROM $loaded((
    SELECT * FROM $assessed(incidents)
    WHERE violations = 0 AND NOT list_has_any(gaps, ['latitude', 'longitude'])
))
