-- An expression: the input text trimmed, with each run of letters in title case.
list_reduce(
    list_transform(
        regexp_extract_all(regexp_replace($input, '^[\s\v]+|[\s\v]+\z', '', 'g'), '\pL+|\PL+'),
        lambda run: if(regexp_matches(run, '^\pL'), upper(run[1]) || lower(run[2:]), run)),
    lambda joined, run: joined || run, '')
