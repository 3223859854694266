WITH facts AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM person_lines), keyed AS (SELECT *, list_filter(fields, lambda x: list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], x))[1] AS key FROM facts), codes AS (SELECT line_no AS ord, fields[1] AS key, fields[2] AS payload FROM (SELECT line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM code_lines)) SELECT k.rec_id, c.ord AS code_line_no, k.key, c.payload FROM keyed k JOIN codes c ON k.key = c.key
