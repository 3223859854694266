SELECT point_id, list_transform(t[1:len(t)-1], lambda x: x::BIGINT) AS features, t[len(t)] AS label FROM (SELECT point_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM int_point_lines)
