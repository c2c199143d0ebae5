WITH split AS (
    SELECT file_name, line_no, list_transform({{csv_fields}}, lambda v: if(v IN ('', 'N/A'), NULL, v)) AS f
    FROM tweet_lines
), typed AS (
    SELECT *,
        if(regexp_full_match(f[2], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ'), try_strptime(f[2], '%Y-%m-%dT%H:%M:%SZ'), NULL) AS posted_at,
        list_transform(f, lambda v: if(regexp_full_match(v, '-?\d+'), try_cast(v AS BIGINT), NULL)) AS i
    FROM split WHERE len(f) = 10
)
SELECT file_name, line_no, f[1] AS username, posted_at, i[3] AS retweets, i[4] AS favorites, f[5] AS text,
    f[6] AS geo, f[7] AS mentions, f[8] AS hashtags, i[9] AS tweet_id, f[10] AS permalink
FROM typed
WHERE (f[2] IS NULL OR posted_at IS NOT NULL) AND (f[3] IS NULL OR i[3] IS NOT NULL)
    AND (f[4] IS NULL OR i[4] IS NOT NULL) AND (f[9] IS NULL OR i[9] IS NOT NULL)
