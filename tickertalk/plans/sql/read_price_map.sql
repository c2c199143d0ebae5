SELECT market, asset, fetched_at, day, price FROM ({{price_entries}}) WHERE asset = 'coin'
