SELECT unnest([1, 2]) AS load_no, unnest(['exported', 'skipped']) AS result, count(*) AS row_count
FROM $clean(incidents)
