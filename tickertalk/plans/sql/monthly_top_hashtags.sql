WITH counts AS (
    SELECT date_trunc('month', day)::DATE AS month, hashtag, count(*) AS n
    FROM ({{hashtag_uses}}) WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, hashtag) AS rank, n / sum(n) OVER (PARTITION BY month) AS share
FROM counts
QUALIFY rank <= 10
