-- The last of each incident's input versions, unless it is withdrawn.
SELECT * FROM $input
QUALIFY NOT withdrawn AND 1 = row_number() OVER (
    PARTITION BY incident_id ORDER BY updated_on DESC NULLS LAST, update_id DESC NULLS LAST)
