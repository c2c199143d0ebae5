WITH messages AS (SELECT * FROM ({{file_tweets}}) WHERE posted_at IS NOT NULL)
SELECT posted_at::DATE AS day, tag, count(*) AS n, sum(sentiment)::BIGINT AS sentiment_sum FROM ({{rated_tags}}) GROUP BY ALL
