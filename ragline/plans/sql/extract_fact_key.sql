WITH facts AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM person_lines), keyed AS (SELECT *, list_filter(fields, lambda x: list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], x))[1] AS key FROM facts) SELECT rec_id, key FROM keyed
