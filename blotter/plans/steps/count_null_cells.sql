SELECT coalesce(sum(len(gaps)), 0)::BIGINT AS null_cells FROM $assessed(incidents)
