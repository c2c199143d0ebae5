WITH exported AS (
    SELECT sub, created - (created - 1420070400) % 1209600 AS slice_start, size
    FROM ({{threads}})
    LEFT JOIN (SELECT line_id, count(*) AS size FROM ({{thread_comments}}) GROUP BY ALL) USING (line_id)
    WHERE sub IN ('coin', 'altcoins', 'economy', 'coinfans') AND created BETWEEN 1420070400 AND 1492537581
)
SELECT sub, slice_start, count(*) AS posts, coalesce(sum(size), 0)::BIGINT AS comments
FROM exported
GROUP BY GROUPING SETS ((sub, slice_start), ())
