SELECT 'index' AS source, series, day, price AS value FROM ({{index_closes}})
UNION ALL SELECT 'quotes', series, quoted_at::DATE, arg_max(price, quoted_at) FROM ({{quote_points}}) GROUP BY ALL
UNION ALL SELECT 'benchmark', 'coin', close_day, price FROM coin_closes WHERE isfinite(price)
