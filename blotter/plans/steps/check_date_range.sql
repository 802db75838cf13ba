SELECT rule, subject, observed, 0::DOUBLE AS threshold, passed
FROM $findings(incidents) WHERE rule = 'date_range'
