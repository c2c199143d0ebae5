SELECT day, price, coalesce(tweets, 0) AS tweets, coalesce(volume, 0) AS volume, coalesce(posts, 0) AS posts,
    coalesce(post_score, 0)::BIGINT AS post_score, coalesce(comments, 0) AS comments
FROM (SELECT close_day AS day, price FROM coin_closes)
FULL JOIN ({{current_volume}}) USING (day)
FULL JOIN (SELECT {{created_day}} AS day, count(*) AS posts, sum(score) AS post_score FROM ({{latest_posts}}) GROUP BY 1) USING (day)
FULL JOIN (SELECT {{created_day}} AS day, count(*) AS comments FROM ({{latest_comments}}) GROUP BY 1) USING (day)
