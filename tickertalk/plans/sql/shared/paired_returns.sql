-- The returns of `closes` and of the coin between the days on which both are priced.
SELECT series, day, own.price / lag(own.price) OVER shared - 1 AS y, coin.price / lag(coin.price) OVER shared - 1 AS x
FROM closes own JOIN coin_closes coin ON close_day = day
WHERE isfinite(own.price) AND own.price > 0 AND isfinite(coin.price) AND coin.price > 0
WINDOW shared AS (PARTITION BY series ORDER BY day)
QUALIFY y IS NOT NULL
