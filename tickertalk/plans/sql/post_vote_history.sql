WITH versions AS (
    SELECT * FROM (SELECT DISTINCT post_id, fetched_at, ups, downs, score, num_comments FROM forum_posts)
    QUALIFY [ups, downs, score, num_comments]
        IS DISTINCT FROM lag([ups, downs, score, num_comments]) OVER (PARTITION BY post_id ORDER BY fetched_at)
)
SELECT post_id, fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY post_id ORDER BY fetched_at) AS valid_to,
    ups, downs, score, num_comments
FROM versions
