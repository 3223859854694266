WITH keyed AS (SELECT *, list_filter(fields, lambda x: list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], x))[1] AS key FROM (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM person_lines)),
tcodes AS (SELECT line_no AS ord, fields[1] AS key, fields[2] AS payload FROM (SELECT line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM code_lines WHERE contains(file_path, 'table2') AND NOT contains(file_path, 'table1')))
SELECT k.rec_id, c.ord AS code_line_no, k.line || ',' || c.payload AS text FROM keyed k JOIN tcodes c ON k.key = c.key WHERE contains(k.file_path, 'table1')
