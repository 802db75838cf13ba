WITH reports AS MATERIALIZED (SELECT DISTINCT * FROM incidents),
links AS MATERIALIZED (
    SELECT p.incident_id AS a, q.incident_id AS b
    FROM reports p JOIN reports q USING (case_number) WHERE a <> b
    UNION
    SELECT p.incident_id AS a, q.incident_id AS b
    FROM reports p JOIN reports q USING (block, iucr)
    WHERE a <> b AND abs(epoch(p.occurred_at - q.occurred_at)) <= 1800
)
SELECT incident_id, root AS group_id, count(*) OVER event AS group_size,
       count(DISTINCT case_number) OVER event AS case_count
FROM reports JOIN $components(links) ON node = incident_id
WINDOW event AS (PARTITION BY root)
