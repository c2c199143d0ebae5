SELECT posted_at::DATE AS day, if(year(posted_at) < 2015, '2011-2014', '2015-2017') AS period,
    sum(coalesce(retweets, 0) + 1)::BIGINT AS volume
FROM tweets WHERE year(posted_at) BETWEEN 2011 AND 2017 GROUP BY ALL
