WITH first_messages AS (
    SELECT * FROM incident_updates
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY update_id) = 1
)
SELECT district, window_start, count(*) AS incidents, count(*) FILTER (arrest) AS arrests
FROM (
    SELECT *, occurred_at::DATE - unnest(range(7))::INT AS window_start FROM first_messages
    WHERE NOT withdrawn AND district IS NOT NULL
      AND received_at BETWEEN occurred_at AND occurred_at + INTERVAL 30 DAYS
)
GROUP BY ALL
