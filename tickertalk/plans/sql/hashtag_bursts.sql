WITH daily AS (SELECT hashtag, day, count(DISTINCT tweet_id) AS n FROM ({{hashtag_uses}}) WHERE day IS NOT NULL GROUP BY ALL)
SELECT d.hashtag, d.day, d.n, coalesce(sum(earlier.n), 0)::BIGINT AS n_before
FROM daily d LEFT JOIN daily earlier ON earlier.hashtag = d.hashtag AND earlier.day BETWEEN d.day - 28 AND d.day - 1
WHERE d.n >= 5
GROUP BY ALL
HAVING 28 * d.n >= 5 * n_before
