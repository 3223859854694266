SELECT file_path, max(c) AS deliveries, count(*) AS lines, min(f) AT TIME ZONE 'UTC' AS first_arrival, max(l) AT TIME ZONE 'UTC' AS last_arrival
FROM (SELECT file_path, line_no, count(*) AS c, min(arrived_at) AS f, max(arrived_at) AS l FROM person_lines GROUP BY file_path, line_no)
GROUP BY file_path HAVING max(c) >= 2
