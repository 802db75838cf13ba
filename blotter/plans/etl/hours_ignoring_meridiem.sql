SELECT incident_year, hour(occurred_at)::INT AS hour,
       regexp_extract(texts[3], ' (\d+):', 1)::INT AS legacy_hour, count(*) AS records
FROM $export_records
WHERE reason IS NULL AND occurred_at IS NOT NULL
GROUP BY ALL
