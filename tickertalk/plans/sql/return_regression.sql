WITH closes AS ({{positive_closes}})
SELECT series, count(*) AS pairs, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta,
    if(min(y) < max(y), corr(y, x) ^ 2, NULL) AS r_squared
FROM ({{paired_returns}})
GROUP BY series
HAVING count(*) >= 10 AND min(x) < max(x)
