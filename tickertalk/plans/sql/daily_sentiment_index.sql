WITH messages AS (SELECT * FROM ({{latest_tweets}}) WHERE posted_at IS NOT NULL),
rated AS (
    SELECT DISTINCT tweet_id, posted_at::DATE AS day, sentiment, if(retweets > 0, retweets, 0) + 1 AS reach FROM ({{rated_tags}})
)
SELECT day, count(*) FILTER (sentiment > 0) AS positive, count(*) FILTER (sentiment < 0) AS negative,
    count(*) FILTER (sentiment = 0) AS balanced, sum(sentiment * reach) / sum(reach) AS mood, price
FROM rated LEFT JOIN coin_closes ON close_day = day
GROUP BY ALL
