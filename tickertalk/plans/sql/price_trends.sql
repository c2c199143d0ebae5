WITH points AS (SELECT market AS series, day AS quoted_at, price FROM ({{latest_prices}}) WHERE asset = 'coin' AND price IS NOT NULL)
SELECT series AS market, quoted_at AS day, price, smoothed, weight, {{direction}} AS direction FROM ({{smoothed_trend}})
