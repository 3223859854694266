WITH pts AS MATERIALIZED (SELECT point_id, list_transform(t[1:len(t)-1], lambda x: x::DOUBLE) AS v, t[len(t)] AS label FROM (SELECT point_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM point_lines))
SELECT label, count(*)::DOUBLE AS est_rows FROM pts GROUP BY label HAVING count(*) >= 0.05 * (SELECT count(*) FROM pts)
