WITH held AS (SELECT DISTINCT tweet_id, hashtag FROM ({{hashtag_uses}})),
counted AS (SELECT *, count(*) OVER (PARTITION BY hashtag) AS holders FROM held)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS n,
    count(*) * (SELECT count(DISTINCT tweet_id) FROM held) / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b ON a.tweet_id = b.tweet_id AND a.hashtag < b.hashtag
GROUP BY a.hashtag, b.hashtag, a.holders, b.holders
HAVING count(*) >= 2
