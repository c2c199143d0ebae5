-- On a symmetric frame, the cubic's slope follows from the normal equations of its two odd terms.
WITH points AS ({{quote_points}}),
slopes AS (
    SELECT series, quoted_at, max(abs(y)) AS scale,
        (sum(k ^ 6) * sum(k * y) - sum(k ^ 4) * sum(k ^ 3 * y)) / (sum(k ^ 6) * sum(k ^ 2) - sum(k ^ 4) ^ 2) AS slope
    FROM ({{frames}})
    GROUP BY ALL
)
SELECT series, quoted_at, if(abs(slope) <= 1e-9 * scale, 0, slope) AS derivative FROM slopes
