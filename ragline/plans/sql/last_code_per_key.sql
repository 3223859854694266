WITH codes AS (SELECT line_no AS ord, fields[1] AS key, fields[2] AS payload FROM (SELECT line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM code_lines)) SELECT key, arg_max(payload, ord) AS payload, max(ord) AS ord FROM codes GROUP BY key
