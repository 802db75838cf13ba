-- Counts of incidents and arrests with their percentage, exactly rounded half up.
SELECT *, ((20000 * arrests + incidents) // nullif(2 * incidents, 0))::DOUBLE / 100
          AS arrest_percentage
FROM $input
