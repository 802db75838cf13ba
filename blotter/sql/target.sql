-- The rows that the target table holds for the input.
SELECT * FROM $with_severity($with_calendar($clean($input)))
