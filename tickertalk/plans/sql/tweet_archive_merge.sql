SELECT tweet_id, username, posted_at, retweets, favorites, text, source_file, fetched_at, first_fetched_at
FROM ({{latest_tweets}})
JOIN (SELECT tweet_id, min(fetched_at) AS first_fetched_at FROM tweets GROUP BY ALL) USING (tweet_id)
