SELECT post_id, p.sub, count(comment_id) AS comments, count(DISTINCT c.author) AS commenters,
    min(c.created - p.created) AS first_reply_seconds,
    first(comment_id ORDER BY c.score DESC NULLS LAST, comment_id) AS top_comment_id
FROM ({{latest_posts}}) p LEFT JOIN ({{latest_comments}}) c USING (post_id)
GROUP BY ALL
