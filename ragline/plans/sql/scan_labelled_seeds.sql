WITH c0 AS MATERIALIZED (SELECT line_no::INTEGER AS cluster_id, list_transform(t[1:len(t)-1], lambda x: x::DOUBLE) AS v FROM (SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM seed_lines))
SELECT cluster_id, v AS centroid FROM c0
