WITH fitted AS (SELECT series, quoted_at, price, sum(y * (1949 - 5 * k * k) / 44149) AS smoothed FROM ({{frames}}) GROUP BY ALL),
compared AS (SELECT *, lag(smoothed) OVER (PARTITION BY series ORDER BY quoted_at) AS previous FROM fitted)
SELECT * EXCLUDE (previous), if(abs(smoothed - previous) > 1e-9 * abs(previous), sign(smoothed - previous), 0)::INT AS weight
FROM compared
