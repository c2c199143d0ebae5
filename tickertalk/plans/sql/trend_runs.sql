WITH points AS ({{quote_points}}),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY quoted_at)
        - row_number() OVER (PARTITION BY series, weight ORDER BY quoted_at) AS run
    FROM ({{smoothed_trend}})
)
SELECT series, min(quoted_at) AS first_at, max(quoted_at) AS last_at, {{direction}} AS direction, count(*) AS points,
    arg_min(price, quoted_at) AS first_price, arg_max(price, quoted_at) AS last_price
FROM numbered
GROUP BY series, weight, run
