SELECT * FROM ({{price_entries}})
QUALIFY row_number() OVER (PARTITION BY market, asset, day ORDER BY fetched_at DESC, price DESC NULLS LAST) = 1
