WITH gaps AS (
    SELECT block, (epoch_us(occurred_at)
                   - lag(epoch_us(occurred_at)) OVER (PARTITION BY block ORDER BY occurred_at))
                  / 1e6 AS gap
    FROM $clean(incidents)
)
SELECT block, count(*) AS incidents, count(*) FILTER (gap <= 604800) AS repeats_within_week,
       median(gap) AS median_gap_seconds, max(gap) AS longest_gap_seconds
FROM gaps GROUP BY block HAVING count(*) >= 2
