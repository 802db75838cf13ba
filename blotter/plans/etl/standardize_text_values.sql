SELECT incident_id,
       $standard_text(case_number) AS case_number,
       $standard_text(block) AS block,
       $standard_text(iucr) AS iucr,
       $standard_text(primary_type) AS primary_type,
       $standard_text(description) AS description,
       $standard_text(location_description) AS location_description,
       $standard_text(fbi_code) AS fbi_code
FROM incidents
