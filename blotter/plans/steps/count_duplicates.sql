SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM $loaded(incidents))) AS duplicates
FROM incidents
