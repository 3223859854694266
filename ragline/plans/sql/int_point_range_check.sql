WITH pts AS MATERIALIZED (SELECT point_id, list_transform(t[1:len(t)-1], lambda x: x::BIGINT) AS v, t[len(t)] AS label FROM (SELECT point_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM int_point_lines))
SELECT point_id, list_max(list_transform(v, lambda x: abs(x))) AS max_abs, len(list_filter(v, lambda x: x < -2147483648 OR x > 2147483647))::INTEGER AS dims_out FROM pts WHERE len(list_filter(v, lambda x: x < -2147483648 OR x > 2147483647)) > 0
