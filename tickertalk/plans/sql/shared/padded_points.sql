-- `points` numbered from 0 as i, and 25 made-up values beyond each end of every series that is long enough.
WITH numbered AS (
    SELECT series, quoted_at, price, row_number() OVER whole - 1 AS i, count(*) OVER whole - 1 AS m,
        first_value(price) OVER whole AS y0, last_value(price) OVER whole AS ym,
        min(quoted_at) OVER whole AS first_at, max(quoted_at) OVER whole AS last_at
    FROM points
    WINDOW whole AS (PARTITION BY series ORDER BY quoted_at ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT series, quoted_at, price, 0 AS step, i, m FROM numbered
UNION ALL SELECT series, first_at, y0 - abs(price - y0), -i, -i, m FROM numbered WHERE m >= 25 AND i BETWEEN 1 AND 25
UNION ALL SELECT series, last_at, ym + abs(price - ym), m - i, 2 * m - i, m FROM numbered WHERE m >= 25 AND m - i BETWEEN 1 AND 25
