WITH RECURSIVE posts AS (
    SELECT * FROM ({{threads}}) QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY line_id DESC) = 1
), elements AS (
    SELECT line_id, sub, []::BIGINT[] AS path, NULL::JSON AS c, json_extract(j, '$.comments[*]') AS below FROM posts
    UNION ALL
    SELECT line_id, sub, list_append(path, place), child, json_extract(child, '$.replies[*]')
    FROM (SELECT line_id, sub, path, unnest(below) AS child, generate_subscripts(below, 1) AS place FROM elements)
    WHERE (child->>'id') IS NOT NULL AND (child->>'parent_id') IS NOT NULL AND (child->>'body') IS NOT NULL
        AND try_cast(child->>'created' AS DOUBLE) IS NOT NULL
), items AS (
    SELECT 'tweet' AS kind, tweet_id::VARCHAR AS item_id, username AS author, text, posted_at, file_name AS origin
    FROM ({{file_tweets}}) WHERE username IS NOT NULL AND tweet_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY file_name DESC, line_no DESC) = 1
    UNION ALL
    SELECT 'post', post_id, author, text, epoch_ms(created * 1000), sub FROM posts
    UNION ALL
    SELECT 'comment', c->>'id', c->>'author', c->>'body', epoch_ms(floor((c->>'created')::DOUBLE)::BIGINT * 1000), sub
    FROM elements WHERE c IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c->>'id' ORDER BY line_id DESC, path DESC) = 1
)
SELECT *, TIMESTAMP '2017-06-05' AS fetched_at FROM items
