SELECT * FROM $loaded((
    SELECT * FROM $assessed(incidents)
    WHERE NOT list_has_any(gaps, ['case_number', 'occurred_at', 'primary_type', 'latitude',
                                  'longitude'])
))
