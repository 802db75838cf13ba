WITH extracted AS MATERIALIZED $assessed($export_rows),
verdict AS MATERIALIZED $export_passes,
complete AS (SELECT *, count(*) AS copies FROM extracted WHERE len(gaps) = 0 GROUP BY ALL),
later_stages AS (
    SELECT 'Transformation' AS stage,
           (SELECT sum(len(gaps) + if(occurred_at IS NULL, 3, 0)) FROM extracted)::BIGINT
               AS nulls_dropped,
           coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_dropped,
           20::BIGINT AS columns_standardized,
           count(*) FILTER (violations > 0) AS out_of_bounds_dropped
    FROM complete
    UNION ALL BY NAME SELECT 'Export' AS stage, 'exported' AS result
    UNION ALL BY NAME SELECT 'Summary tables export' AS stage, 'created' AS result
)
SELECT 'Validation' AS stage, if((FROM verdict), 'complete', 'failed') AS status
UNION ALL BY NAME
SELECT *, 'complete' AS status FROM later_stages WHERE (FROM verdict)
