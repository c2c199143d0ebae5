WITH closes AS ({{positive_closes}})
SELECT series, day,
    if(min(x) OVER recent < max(x) OVER recent AND min(y) OVER recent < max(y) OVER recent, corr(y, x) OVER recent, NULL)
        AS correlation
FROM ({{paired_returns}})
WINDOW recent AS (PARTITION BY series ORDER BY day ROWS 29 PRECEDING)
QUALIFY count(*) OVER recent = 30
