WITH points AS ({{quote_points}})
SELECT series, quoted_at, price, smoothed FROM ({{smoothed_trend}})
