WITH split AS (SELECT *, {{csv_fields}} AS f FROM index_lines WHERE line_no > 1)
SELECT series, bourse, line_no, try_cast(f[1] AS DATE) AS day, try_cast(f[8] AS DOUBLE) AS value
FROM split
WHERE regexp_full_match(f[1], '\d{4}-\d\d-\d\d') AND day IS NOT NULL AND regexp_full_match(f[8], '-?\d+(\.\d+)?')
