WITH facts AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM person_lines),
codes AS (SELECT line_no AS ord, fields[1] AS key, fields[2] AS payload FROM (SELECT line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM code_lines)),
last AS (SELECT key, arg_max(payload, ord) AS payload FROM codes GROUP BY key),
keys AS (SELECT list(key) AS ks FROM last),
hit AS (SELECT rec_id, line, list_filter(fields, lambda x: list_contains(ks, x))[1] AS key FROM facts, keys)
SELECT h.rec_id, h.key, l.payload, h.line || ',' || l.payload AS text FROM hit h JOIN last l ON h.key = l.key
