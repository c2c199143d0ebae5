WITH gaps AS (
    SELECT *, created - lag(created) OVER (PARTITION BY author ORDER BY created) AS gap
    FROM forum_comments WHERE author IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY author ORDER BY created) AS session FROM gaps)
SELECT author, min(created) AS first_created, max(created) AS last_created,
    count(DISTINCT comment_id) AS comments, count(DISTINCT post_id) AS threads
FROM numbered
GROUP BY author, session
