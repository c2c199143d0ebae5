SELECT word, count(*) AS n
FROM (SELECT unnest({{words}}) AS word FROM ({{latest_tweets}}))
WHERE word NOT IN ({{stopwords}})
GROUP BY word
