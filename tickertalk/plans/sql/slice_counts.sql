SELECT sub, 1420070400 + 1209600 * floor((created - 1420070400) / 1209600)::BIGINT AS slice_start, count(*) AS n
FROM (SELECT DISTINCT sub, post_id, created FROM forum_posts)
GROUP BY ALL
