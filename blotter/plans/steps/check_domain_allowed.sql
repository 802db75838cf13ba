SELECT 'type_known' AS rule, 'primary_type' AS subject, count(primary_type)::DOUBLE AS observed,
       0::DOUBLE AS threshold, observed = 0 AS passed
FROM incidents ANTI JOIN known_types USING (primary_type)
