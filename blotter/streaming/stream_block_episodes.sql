WITH marked AS (
    SELECT block, occurred_at, arrest,
           if(occurred_at <= lag(occurred_at) OVER (PARTITION BY block ORDER BY occurred_at)
                             + INTERVAL 24 HOURS, 0, 1) AS starts
    FROM (SELECT DISTINCT * FROM incidents)
    WHERE block IS NOT NULL AND occurred_at IS NOT NULL
)
SELECT block, min(occurred_at) AS first_at, max(occurred_at) AS last_at, count(*) AS incidents,
       count(*) FILTER (arrest) AS arrests
FROM (SELECT *, sum(starts) OVER (PARTITION BY block ORDER BY occurred_at) AS episode FROM marked)
GROUP BY block, episode HAVING count(*) >= 2
