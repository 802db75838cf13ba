WITH measured AS (
    SELECT 'incidents' AS source, * FROM $findings(incidents)
    UNION ALL SELECT 'incident_updates', * FROM $findings(incident_updates)
    UNION ALL SELECT unnest(['incidents', 'incident_updates']), 'required_column', '', 1, true
), verdicts AS (
    SELECT source, rule,
           if(rule = 'date_range', greatest(sum(observed), (NOT bool_and(passed))::INT),
              count(*) FILTER (NOT passed))::BIGINT AS failures,
           list_position(['required_column', 'date_range', 'bounding_box', 'type_present',
                          'null_rate'], rule) AS turn
    FROM measured GROUP BY source, rule
)
SELECT source, rule, failures, failures = 0 AS passed,
       turn IS NOT DISTINCT FROM min(if(failures > 0, turn, NULL)) OVER (PARTITION BY source)
           AS stops_run
FROM verdicts
