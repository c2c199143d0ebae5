SELECT posted_at::DATE AS day, sum(coalesce(retweets, 0) + 1)::BIGINT AS volume
FROM tweets WHERE posted_at IS NOT NULL GROUP BY ALL
