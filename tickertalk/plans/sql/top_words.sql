SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank
FROM (SELECT unnest({{words}}) AS word FROM ({{file_tweets}}))
WHERE word NOT IN ({{stopwords}})
GROUP BY word
