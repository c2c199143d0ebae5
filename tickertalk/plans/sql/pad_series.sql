WITH points AS ({{quote_points}})
SELECT series, quoted_at, price, step::INT AS step FROM ({{padded_points}})
