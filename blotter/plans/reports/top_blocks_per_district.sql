WITH types AS (
    SELECT incident_year, district, block, primary_type, count(*) AS n
    FROM $clean(incidents) GROUP BY ALL
), blocks AS (
    SELECT incident_year, district, block, sum(n)::BIGINT AS incidents,
           first(primary_type ORDER BY n DESC, primary_type) AS main_type
    FROM types GROUP BY ALL
)
SELECT incident_year, district,
       (row_number() OVER (area ORDER BY incidents DESC, block))::INT AS position,
       block, incidents, incidents / sum(incidents) OVER area AS share, main_type
FROM blocks
WINDOW area AS (PARTITION BY incident_year, district)
QUALIFY position <= 5
