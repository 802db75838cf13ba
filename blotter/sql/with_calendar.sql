-- The input with month, weekday and hour.
SELECT *, month(occurred_at)::INT AS month, dayname(occurred_at) AS day_name,
       hour(occurred_at)::INT AS hour
FROM $input
