SELECT posted_at::DATE AS day, count(*) AS tweets, sum(coalesce(retweets, 0) + 1)::BIGINT AS volume
FROM ({{latest_tweets}}) WHERE posted_at IS NOT NULL GROUP BY ALL
