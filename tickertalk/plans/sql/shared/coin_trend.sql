WITH points AS (SELECT 'coin' AS series, close_day AS quoted_at, price FROM coin_closes WHERE isfinite(price))
SELECT quoted_at AS day, weight FROM ({{smoothed_trend}})
