-- The input with its severity label.
SELECT *, CASE
    WHEN primary_type IN ('ARSON', 'ASSAULT', 'BATTERY', 'CRIMINAL SEXUAL ASSAULT', 'HOMICIDE',
                          'ROBBERY') THEN 'violent'
    WHEN primary_type IN ('BURGLARY', 'CRIMINAL DAMAGE', 'CRIMINAL TRESPASS',
                          'MOTOR VEHICLE THEFT', 'THEFT') THEN 'property'
    ELSE 'other' END AS severity
FROM $input
