-- The distinct complete rows of the input that lie in the box.
SELECT DISTINCT * FROM $loaded((SELECT * FROM $assessed($input) WHERE is_clean))
