SELECT try_cast(line[:10] AS DATE) AS day, line[11:] AS text
FROM dated_lines
WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d') AND day IS NOT NULL
