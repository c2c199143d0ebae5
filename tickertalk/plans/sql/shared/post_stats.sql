-- The engagement report over `posts`.
SELECT dimension, coalesce(key, '') AS group_key, {{engagement_sums}}
FROM (
    SELECT 'day' AS dimension, strftime(day, '%Y/%m/%d') AS key, * FROM posts
    UNION ALL SELECT 'author', author, * FROM posts
    UNION ALL SELECT 'domain', domain, * FROM posts
)
GROUP BY 1, 2
