SELECT posted_at::DATE AS day,
    CASE WHEN year(posted_at) BETWEEN 2011 AND 2014 THEN '2011-2014'
         WHEN year(posted_at) BETWEEN 2015 AND 2017 THEN '2015-2017' END AS period,
    sum(coalesce(retweets, 0) + 1)::BIGINT AS volume
FROM ({{file_tweets}})
WHERE posted_at IS NOT NULL
GROUP BY 1, 2
