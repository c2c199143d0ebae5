SELECT *, if(price > previous_price, 'up', 'down') AS direction
FROM (
    SELECT *, lag(quoted_at) OVER earlier AS previous_at, lag(price) OVER earlier AS previous_price
    FROM ({{quote_points}}) WHERE price > 0
    WINDOW earlier AS (PARTITION BY series ORDER BY quoted_at)
)
WHERE abs(price - previous_price) > 0.05::DOUBLE * previous_price
