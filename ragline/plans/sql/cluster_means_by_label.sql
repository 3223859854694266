WITH pts AS MATERIALIZED (SELECT point_id, list_transform(t[1:len(t)-1], lambda x: x::DOUBLE) AS v, t[len(t)] AS label FROM (SELECT point_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM point_lines))
SELECT label, [avg(v[1]), avg(v[2]), avg(v[3])] AS centroid, count(*) AS n FROM pts GROUP BY label
