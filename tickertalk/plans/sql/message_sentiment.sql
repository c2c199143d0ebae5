WITH messages AS ({{latest_tweets}})
SELECT tweet_id, count(*) AS matches, sentiment FROM ({{rated_tags}}) GROUP BY ALL
