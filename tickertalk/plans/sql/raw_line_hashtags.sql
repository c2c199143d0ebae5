SELECT hashtag, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, hashtag) AS rank
FROM (SELECT unnest({{hashtags}}) AS hashtag FROM (SELECT line AS text FROM tweet_lines))
GROUP BY hashtag
