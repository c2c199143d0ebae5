WITH posts AS ({{latest_posts}}), comments AS ({{latest_comments}}),
findings AS (
    SELECT sub, 'post_rows' AS finding FROM forum_posts
    UNION ALL SELECT sub, 'posts' FROM posts
    UNION ALL SELECT sub, 'comment_rows' FROM forum_comments
    UNION ALL SELECT sub, 'comments' FROM comments
    UNION ALL SELECT sub, 'without_post' FROM comments WHERE post_id NOT IN (SELECT post_id FROM posts)
    UNION ALL SELECT sub, 'without_parent' FROM comments
        WHERE starts_with(parent_id, 't1_') AND parent_id[4:] NOT IN (SELECT comment_id FROM comments)
    UNION ALL SELECT c.sub, 'before_post' FROM comments c JOIN posts p USING (post_id) WHERE c.created < p.created
)
SELECT sub,
    count(*) FILTER (finding = 'post_rows') AS post_rows,
    count(*) FILTER (finding = 'posts') AS posts,
    count(*) FILTER (finding = 'comment_rows') AS comment_rows,
    count(*) FILTER (finding = 'comments') AS comments,
    count(*) FILTER (finding = 'without_post') AS without_post,
    count(*) FILTER (finding = 'without_parent') AS without_parent,
    count(*) FILTER (finding = 'before_post') AS before_post
FROM findings
GROUP BY sub
