WITH closes AS ({{index_closes}})
SELECT series, count(*) AS steps,
    count(*) FILTER (y < 0 AND x < 0) AS both_lose, count(*) FILTER (y < 0 AND x >= 0) AS only_index,
    count(*) FILTER (y >= 0 AND x < 0) AS only_coin, count(*) FILTER (y >= 0 AND x >= 0) AS neither,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM ({{paired_returns}})
GROUP BY series
