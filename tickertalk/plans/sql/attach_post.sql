SELECT comment_id, post_id, parent_id, c.author, c.created, c.score, p.sub
FROM ({{latest_comments}}) c JOIN ({{latest_posts}}) p USING (post_id)
WHERE p.sub IN ('coin', 'altcoins', 'economy', 'coinfans') AND p.created BETWEEN 1420070400 AND 1492537581
