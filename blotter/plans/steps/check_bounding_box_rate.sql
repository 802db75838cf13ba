SELECT rule, subject, observed, 1::DOUBLE AS threshold, passed
FROM $findings(incidents) WHERE rule = 'bounding_box'
