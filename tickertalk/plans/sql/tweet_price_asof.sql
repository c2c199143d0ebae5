WITH quotes AS (SELECT * FROM ({{quote_points}}) WHERE series = 'coin')
SELECT tweet_id, posted_at, current.quoted_at, current.price, later.price AS price_after
FROM ({{latest_tweets}})
ASOF LEFT JOIN quotes current ON posted_at >= current.quoted_at
ASOF LEFT JOIN quotes later ON posted_at + INTERVAL 24 HOURS >= later.quoted_at
