SELECT DISTINCT series, quoted_at, price FROM price_quotes WHERE isfinite(price)
