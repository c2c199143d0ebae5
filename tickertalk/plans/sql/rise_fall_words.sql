WITH counts AS (
    SELECT word, count(*) FILTER (change > 0) AS n_rise, count(*) FILTER (change < 0) AS n_fall
    FROM (SELECT day, unnest({{words}}) AS word FROM ({{dated_text}})) JOIN ({{coin_returns}}) USING (day)
    WHERE change <> 0 AND word NOT IN ({{stopwords}})
    GROUP BY word
)
SELECT *,
    ((n_rise + 1) / (sum(n_rise) OVER () + count(*) OVER ())) / ((n_fall + 1) / (sum(n_fall) OVER () + count(*) OVER ())) AS ratio
FROM counts
QUALIFY n_rise + n_fall >= 10
