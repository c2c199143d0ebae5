-- A mark after each scheme lets a link that starts within the previous link's host be found too.
WITH links AS (
    SELECT DISTINCT tweet_id, retweets, lower(unnest(regexp_extract_all(
        regexp_replace(text, '[Hh][Tt][Tt][Pp][Ss]?://', '\0<link>', 'g'), '<link> ?([A-Za-z0-9.-]+)', 1))) AS domain
    FROM ({{latest_tweets}})
),
tweeted AS (SELECT domain, count(*) AS tweets, sum(coalesce(retweets, 0) + 1) AS volume FROM links GROUP BY domain),
posted AS (SELECT {{url_domain}} AS domain, count(*) AS posts, sum(score) AS score FROM ({{latest_posts}}) GROUP BY 1)
SELECT domain, coalesce(tweets, 0) AS tweets, coalesce(volume, 0)::BIGINT AS volume,
    coalesce(posts, 0) AS posts, coalesce(score, 0)::BIGINT AS score
FROM tweeted FULL JOIN posted USING (domain)
WHERE domain IS NOT NULL
