SELECT tweet_id, posted_at::DATE AS day, unnest({{hashtags}}) AS hashtag FROM ({{latest_tweets}})
