WITH trend AS (
    SELECT try_cast(line AS DATE) AS day, max(if(list_name = 'rise_days', 1, -1)) AS weight
    FROM lookup_lines
    WHERE list_name IN ('rise_days', 'fall_days') AND regexp_full_match(line, '\d{4}-\d\d-\d\d')
    GROUP BY 1
)
{{word_scores}}
