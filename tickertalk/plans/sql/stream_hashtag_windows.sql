WITH uses AS (
    SELECT posted_at::DATE AS day, unnest({{hashtags}}) AS hashtag
    FROM (SELECT DISTINCT tweet_id, posted_at, text FROM tweets WHERE posted_at IS NOT NULL)
)
SELECT first_day, hashtag, count(*) AS n
FROM (SELECT day - unnest(range(7))::INT AS first_day, hashtag FROM uses)
GROUP BY ALL
