WITH facts AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM person_lines), keyed AS (SELECT *, list_filter(fields, lambda x: list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], x))[1] AS key FROM facts), codes AS (SELECT line_no AS ord, fields[1] AS key, fields[2] AS payload FROM (SELECT line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM code_lines)), last AS (SELECT key, arg_max(payload, ord) AS payload FROM codes WHERE list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], key) GROUP BY key)
SELECT (arrived_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows, count(k.key) AS keyed, count(l.payload) AS matched
FROM keyed k LEFT JOIN last l ON k.key = l.key GROUP BY day
