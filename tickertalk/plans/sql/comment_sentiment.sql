WITH comments AS ({{latest_comments}}),
rated AS (
    SELECT comment_id, count(*) FILTER (polarity = 1) AS plus, count(*) FILTER (polarity = -1) AS minus
    FROM (SELECT comment_id, unnest({{words}}) AS word FROM comments) JOIN ({{lexicon}}) USING (word)
    GROUP BY ALL
)
SELECT sub, date_trunc('month', {{created_day}})::DATE AS month, count(*) AS comments,
    coalesce(sum(plus), 0)::BIGINT AS positive_words, coalesce(sum(minus), 0)::BIGINT AS negative_words,
    count(*) FILTER (plus > minus) AS positive_comments, count(*) FILTER (plus < minus) AS negative_comments
FROM comments LEFT JOIN rated USING (comment_id)
GROUP BY 1, 2
