SELECT file_path, line_no, arg_min(rec_id, (arrived_at, rec_id)) AS rec_id, min(arrived_at) AT TIME ZONE 'UTC' AS arrived_at, arg_min(line, (arrived_at, rec_id)) AS line
FROM person_lines GROUP BY file_path, line_no
