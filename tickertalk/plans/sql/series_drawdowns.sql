WITH points AS (SELECT * FROM ({{quote_points}}) WHERE price > 0),
troughs AS (
    SELECT series, 1 - price / peak AS drawdown, peak, quoted_at AS trough_at
    FROM (SELECT *, max(price) OVER (PARTITION BY series ORDER BY quoted_at) AS peak FROM points)
    QUALIFY row_number() OVER (PARTITION BY series ORDER BY price / peak, quoted_at) = 1
)
SELECT series, drawdown, min(quoted_at) FILTER (price = peak) AS peak_at, trough_at,
    min(quoted_at) FILTER (price >= peak AND quoted_at > trough_at) AS recovered_at
FROM troughs JOIN points USING (series)
GROUP BY ALL
