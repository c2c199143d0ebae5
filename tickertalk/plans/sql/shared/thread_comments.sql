WITH RECURSIVE elements AS (
    SELECT line_id, post_id, sub, unnest(json_extract(j, '$.comments[*]')) AS c FROM ({{threads}})
    UNION ALL
    SELECT line_id, post_id, sub, unnest(json_extract(c, '$.replies[*]')) FROM elements
    WHERE (c->>'id') IS NOT NULL AND (c->>'body') IS NOT NULL
)
SELECT * FROM elements WHERE (c->>'id') IS NOT NULL AND (c->>'body') IS NOT NULL
