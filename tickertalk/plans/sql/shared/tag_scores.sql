SELECT tag, count(*) AS n, sum(sentiment)::BIGINT AS sentiment_sum,
    sum((length(text) - sentiment) * length(text))::BIGINT AS score
FROM ({{rated_tags}})
GROUP BY tag
