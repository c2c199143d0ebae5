SELECT * EXCLUDE (line_id, j) FROM ({{threads}})
