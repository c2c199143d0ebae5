SELECT *, {{direction}} AS direction
FROM (
    SELECT *, coalesce(sign(price - lag(price) OVER (PARTITION BY series ORDER BY quoted_at)), 0)::INT AS weight
    FROM ({{quote_points}})
)
