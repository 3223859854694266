WITH pts AS MATERIALIZED (SELECT point_id, list_transform(t[1:len(t)-1], lambda x: x::DOUBLE) AS v, t[len(t)] AS label FROM (SELECT point_id, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM point_lines)),
c0 AS MATERIALIZED (SELECT line_no::INTEGER AS cluster_id, list_transform(t[1:len(t)-1], lambda x: x::DOUBLE) AS v FROM (SELECT line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS t FROM seed_lines)),
a1 AS MATERIALIZED (
  SELECT p.point_id, p.v, c.cluster_id, (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]) AS d2
  FROM pts p, c0 c
  QUALIFY row_number() OVER (PARTITION BY p.point_id ORDER BY (p.v[1] - c.v[1]) * (p.v[1] - c.v[1]) + (p.v[2] - c.v[2]) * (p.v[2] - c.v[2]) + (p.v[3] - c.v[3]) * (p.v[3] - c.v[3]), c.cluster_id) = 1),
c1 AS MATERIALIZED (SELECT cluster_id, [sum(v[1]) / count(*), sum(v[2]) / count(*), sum(v[3]) / count(*)] AS v, count(*) AS n FROM a1 GROUP BY cluster_id),
s AS (SELECT coalesce(CASE WHEN c1.v IS NULL THEN NULL ELSE sqrt((c0.v[1] - c1.v[1]) * (c0.v[1] - c1.v[1]) + (c0.v[2] - c1.v[2]) * (c0.v[2] - c1.v[2]) + (c0.v[3] - c1.v[3]) * (c0.v[3] - c1.v[3])) END <= 1e-6, false) AS converged FROM c0 LEFT JOIN c1 USING (cluster_id))
SELECT count(*) AS k, count(*) FILTER (WHERE converged) AS n_converged, count(*) = count(*) FILTER (WHERE converged) AS all_converged FROM s
