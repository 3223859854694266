WITH p AS (SELECT line_no, CASE WHEN line <> '' AND regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields FROM code_lines),
k AS (SELECT line_no, fields[1] AS key, fields[2] AS payload, len(fields) AS n FROM p)
SELECT line_no, key, payload,
  CASE WHEN n < 2 THEN 'no_payload'
       WHEN EXISTS (SELECT 1 FROM k k2 WHERE k2.key = k.key AND k2.line_no > k.line_no) THEN 'shadowed'
       WHEN NOT list_contains(['Eunuch', 'Female', 'Intersex', 'Male', 'Non-Binary', 'Transgender', 'unknown'], key) OR key IS NULL THEN 'outside_vocabulary'
       ELSE 'ok' END AS problem
FROM k
