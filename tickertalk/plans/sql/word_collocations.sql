WITH texts AS (SELECT {{words}} AS words FROM ({{latest_comments}})),
pairs AS (SELECT unnest(words[:-2]) AS word_a, unnest(words[2:]) AS word_b FROM texts WHERE len(words) > 1),
counts AS (
    SELECT word_a, word_b, count(*) AS n FROM pairs
    WHERE word_a NOT IN ({{stopwords}}) AND word_b NOT IN ({{stopwords}})
    GROUP BY ALL
)
SELECT *, n * sum(n) OVER () / (sum(n) OVER (PARTITION BY word_a) * sum(n) OVER (PARTITION BY word_b)) AS lift
FROM counts
QUALIFY n >= 5
