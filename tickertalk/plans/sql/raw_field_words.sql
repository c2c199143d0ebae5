WITH pieces AS (SELECT string_split(rtrim(line, ','), ',')[5] AS text FROM tweet_lines),
tokens AS (SELECT unnest({{verbatim_words}}) AS token FROM pieces)
SELECT lower(token) AS word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, lower(token)) AS rank
FROM tokens
WHERE token NOT IN (SELECT line FROM lookup_lines WHERE list_name = 'stop')
GROUP BY 1
