WITH searches AS (
    SELECT unnest(['coin', 'altcoins', 'economy', 'coinfans']) AS sub, 1420070400 + 1209601 * k AS slice_start
    FROM range(59) slices(k)
)
SELECT s.sub, slice_start, count(post_id) AS n
FROM searches s LEFT JOIN ({{latest_posts}}) p ON p.sub = s.sub AND created BETWEEN slice_start AND slice_start + 1209600
GROUP BY GROUPING SETS ((s.sub, slice_start), ())
