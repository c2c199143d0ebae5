-- Each of `points` with the value y that lies k places from it.
WITH padded AS MATERIALIZED ({{padded_points}}),
centres AS (SELECT *, unnest(range(-25, 26)) AS k FROM padded WHERE step = 0)
SELECT c.series, c.quoted_at, c.price, k, if(c.m >= 25, p.price, NULL) AS y
FROM centres c LEFT JOIN padded p ON p.series = c.series AND p.i = c.i + k
