WITH documents AS (SELECT line_id, if(json_valid(line), line, 'null')::JSON AS j FROM forum_threads),
typed AS (
    SELECT j->>'id' AS post_id, j->>'title' AS title, j->>'author' AS author, j->>'selftext' AS text,
        floor(try_cast(j->>'created' AS DOUBLE))::BIGINT AS created, try_cast(j->>'likes' AS BOOLEAN) AS likes,
        try_cast(j->>'ups' AS BIGINT) AS ups, try_cast(j->>'downs' AS BIGINT) AS downs,
        try_cast(j->>'score' AS BIGINT) AS score, j->>'url' AS url, j->>'thumbnail' AS thumbnail,
        j->>'fullname' AS fullname, try_cast(j->>'gilded' AS BIGINT) AS gilded,
        try_cast(j->>'num_comments' AS BIGINT) AS num_comments, try_cast(j->>'num_reports' AS BIGINT) AS num_reports,
        try_cast(j->>'over_18' AS BOOLEAN) AS over_18, j->>'sub' AS sub, line_id, j
    FROM documents
)
SELECT * FROM typed
WHERE post_id IS NOT NULL AND sub IS NOT NULL AND created IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY post_id, created ORDER BY line_id DESC) = 1
