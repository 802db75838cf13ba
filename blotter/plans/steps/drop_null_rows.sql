SELECT * FROM $loaded((SELECT * FROM $assessed(incidents) WHERE len(gaps) = 0))
