SELECT count(*) AS out_of_bounds FROM $assessed(incidents)
WHERE violations > 0 OR list_has_any(gaps, ['latitude', 'longitude'])
