WITH RECURSIVE comments AS MATERIALIZED ({{latest_comments}}),
placed AS (
    SELECT comment_id, comment_id AS root_id, 1 AS depth FROM comments WHERE starts_with(parent_id, 't3_')
    UNION ALL
    SELECT reply.comment_id, root_id, depth + 1 FROM placed JOIN comments reply ON reply.parent_id = 't1_' || placed.comment_id
)
SELECT comment_id, post_id, root_id, depth FROM comments LEFT JOIN placed USING (comment_id)
