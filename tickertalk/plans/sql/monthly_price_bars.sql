SELECT series, date_trunc('month', quoted_at)::DATE AS month, arg_min(price, quoted_at) AS open_price,
    max(price) AS high_price, min(price) AS low_price, arg_max(price, quoted_at) AS close_price, count(*) AS points
FROM ({{quote_points}})
GROUP BY ALL
