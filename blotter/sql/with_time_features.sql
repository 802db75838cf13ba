-- The input with the five time features.
SELECT *, year(occurred_at)::INT AS event_year, month(occurred_at)::INT AS event_month,
       dayname(occurred_at) AS event_day_of_week, hour(occurred_at)::INT AS event_hour,
       isodow(occurred_at) >= 6 AS event_is_weekend
FROM $input
