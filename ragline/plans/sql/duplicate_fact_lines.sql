SELECT line, count(*) AS copies, count(DISTINCT file_path) AS files FROM person_lines GROUP BY line HAVING count(*) >= 2
