SELECT lower(line) AS word, max(if(list_name = 'positive', 1, -1)) AS polarity
FROM lookup_lines
WHERE list_name IN ('positive', 'negative') AND line <> '' AND NOT starts_with(line, ';')
GROUP BY ALL
