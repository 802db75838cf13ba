WITH first_messages AS (
    SELECT primary_type, (received_at::DATE - occurred_at::DATE)::DOUBLE AS days
    FROM incident_updates ANTI JOIN incidents USING (incident_id)
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY update_id) = 1
)
SELECT primary_type, count(*) AS reports, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.95) AS p95_days, avg((days > 30)::INT) AS late_share
FROM first_messages WHERE days >= 0 GROUP BY ALL
