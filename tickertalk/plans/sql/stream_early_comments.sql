SELECT DISTINCT post_id, comment_id, p.sub, c.created - p.created AS delay_seconds
FROM forum_posts p JOIN forum_comments c USING (post_id)
WHERE c.created - p.created BETWEEN 0 AND 3600
