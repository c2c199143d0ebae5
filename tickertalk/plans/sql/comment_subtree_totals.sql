WITH RECURSIVE comments AS MATERIALIZED ({{latest_comments}}),
subtrees AS (
    SELECT comment_id AS top, comment_id, parent_id, score FROM comments
    UNION
    SELECT top, reply.comment_id, reply.parent_id, reply.score
    FROM subtrees JOIN comments reply ON reply.parent_id = 't1_' || subtrees.comment_id
)
SELECT top AS comment_id, count(*) FILTER (parent_id = 't1_' || top AND subtrees.comment_id <> top) AS replies,
    count(*) - 1 AS descendants, coalesce(sum(score), 0)::BIGINT AS subtree_score
FROM subtrees
GROUP BY top
