WITH prices AS ({{latest_prices}})
SELECT market, day, coin_price, gold_price
FROM (SELECT market, day, price AS coin_price FROM prices WHERE asset = 'coin')
FULL JOIN (SELECT market, day, price AS gold_price FROM prices WHERE asset = 'gold') USING (market, day)
