WITH s AS (SELECT len(string_split(regexp_replace(line, ' +$', ''), ' ')) - 1 AS d FROM seed_lines ORDER BY line_no LIMIT 1),
p AS (SELECT point_id, file_path, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM point_lines),
c AS (
  SELECT point_id, file_path, line_no,
    CASE WHEN len(t) < 2 THEN 'too_few_tokens'
         WHEN len(list_filter(t[1:len(t) - 1], lambda x: NOT regexp_full_match(x, '[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?') AND NOT regexp_full_match(x, '[+-]?(?:NaN|Infinity)'))) > 0 THEN 'not_a_number'
         WHEN len(list_filter(t[1:len(t) - 1], lambda x: regexp_full_match(x, '[+-]?(?:NaN|Infinity)') OR coalesce(isinf(try_cast(x AS DOUBLE)), true))) > 0 THEN 'non_finite'
         WHEN len(t) - 1 <> (SELECT d FROM s) THEN 'wrong_dimension' END AS problem
  FROM p)
SELECT point_id, file_path, line_no, problem FROM c WHERE problem IS NOT NULL
