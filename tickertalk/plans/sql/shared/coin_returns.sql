WITH priced AS (SELECT * FROM coin_closes WHERE isfinite(price) AND price > 0)
SELECT today.close_day AS day, today.price / yesterday.price - 1 AS change
FROM priced today JOIN priced yesterday ON yesterday.close_day = today.close_day - 1
