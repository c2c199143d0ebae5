WITH RECURSIVE held AS (SELECT DISTINCT tweet_id, hashtag FROM ({{hashtag_uses}})),
needed AS (SELECT greatest(5, count(DISTINCT tweet_id) / 1000) AS n FROM held),
frequent AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY hashtag) >= (SELECT n FROM needed)),
subsets AS (
    SELECT tweet_id, hashtag AS hashtags, hashtag AS greatest_member, 1 AS members FROM frequent
    UNION ALL
    SELECT tweet_id, hashtags || ' ' || hashtag, hashtag, members + 1
    FROM subsets JOIN frequent USING (tweet_id) WHERE hashtag > greatest_member
)
SELECT hashtags, members, count(*) AS n FROM subsets WHERE members > 1
GROUP BY ALL
HAVING count(*) >= (SELECT n FROM needed)
