SELECT source, row_ref, tag, line FROM (
  SELECT source, row_ref, line, CASE WHEN contains(file_path, 'table1') THEN '1' WHEN contains(file_path, 'table2') THEN '2' END AS tag
  FROM (SELECT 'person_lines' AS source, rec_id AS row_ref, file_path, line FROM person_lines
        UNION ALL SELECT 'code_lines', line_no, file_path, line FROM code_lines)
) WHERE tag IS NOT NULL
