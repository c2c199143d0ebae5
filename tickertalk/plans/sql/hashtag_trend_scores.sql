SELECT hashtag, count(*) AS n, count(*) FILTER (weight = 1) AS n_up, count(*) FILTER (weight = -1) AS n_down,
    n_up - n_down AS score
FROM ({{hashtag_uses}}) LEFT JOIN ({{coin_trend}}) USING (day)
WHERE day IS NOT NULL
GROUP BY hashtag
