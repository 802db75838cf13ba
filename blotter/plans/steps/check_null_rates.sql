SELECT rule, subject, observed, 0.05::DOUBLE AS threshold, passed
FROM $findings(incidents) WHERE rule = 'null_rate'
