WITH counts AS (
    SELECT sub, word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY word) AS share
    FROM (SELECT sub, unnest({{words}}) AS word FROM ({{latest_comments}}))
    WHERE word NOT IN ({{stopwords}})
    GROUP BY sub, word
)
SELECT *, row_number() OVER (PARTITION BY sub ORDER BY share DESC, n DESC, word) AS rank
FROM counts WHERE n >= 5
QUALIFY rank <= 20
