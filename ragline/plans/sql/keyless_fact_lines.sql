WITH facts AS (SELECT *, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM person_lines), keyed AS (SELECT *, list_filter(fields, lambda x: list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], x))[1] AS key FROM facts)
SELECT rec_id, file_path, line_no, line,
  CASE WHEN len(fields) = 0 OR line = '' THEN 'empty'
       WHEN len(list_filter(fields, lambda x: list_contains(['eunuch', 'female', 'intersex', 'male', 'non-binary', 'transgender', 'unknown'], lower(trim(x, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))))) > 0 THEN 'near_match'
       ELSE 'no_match' END AS reason
FROM keyed WHERE key IS NULL
