SELECT c->>'id' AS comment_id, post_id, c->>'parent_id' AS parent_id, c->>'author' AS author, c->>'body' AS text,
    floor(try_cast(c->>'created' AS DOUBLE))::BIGINT AS created, try_cast(c->>'likes' AS BOOLEAN) AS likes,
    try_cast(c->>'ups' AS BIGINT) AS ups, try_cast(c->>'downs' AS BIGINT) AS downs,
    try_cast(c->>'score' AS BIGINT) AS score, sub
FROM ({{thread_comments}})
