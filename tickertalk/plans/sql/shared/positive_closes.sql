SELECT series, quoted_at::DATE AS day, arg_max(price, quoted_at) AS price
FROM ({{quote_points}}) WHERE price > 0 GROUP BY ALL
