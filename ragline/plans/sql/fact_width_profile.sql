WITH facts AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM person_lines)
SELECT len(fields)::INTEGER AS n_fields, (list_position(list_transform(fields, lambda x: list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], x)), true) - 1)::INTEGER AS key_pos, count(*) AS rows
FROM facts GROUP BY ALL
