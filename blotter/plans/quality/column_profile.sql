WITH counts AS (
    SELECT column_name, text, count(*) AS copies
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM incidents) ON COLUMNS(*)
          INTO NAME column_name VALUE text)
    GROUP BY ALL
), typed AS (
    SELECT d.column_name, text, copies,
           CASE WHEN column_type = 'FLOAT' THEN try_cast(text AS FLOAT)::DOUBLE
                WHEN column_type LIKE '%INT%' THEN try_cast(text AS DOUBLE) END AS number,
           if(column_type LIKE 'TIMESTAMP%', try_cast(text AS TIMESTAMP), NULL) AS moment,
           if(column_type = 'VARCHAR', length(text), NULL) AS characters
    FROM (DESCRIBE incidents) d
    LEFT JOIN counts c
        ON c.column_name = d.column_name AND NOT (column_type = 'FLOAT' AND text LIKE '%nan')
)
SELECT column_name,
       ((SELECT count(*) FROM incidents) - coalesce(sum(copies), 0))::BIGINT AS missing,
       count(text) AS distinct_values, coalesce(max(copies), 0) AS top_count,
       min(number) AS min_number, max(number) AS max_number,
       min(moment) AS min_time, max(moment) AS max_time, max(characters)::INT AS max_length
FROM typed GROUP BY column_name
