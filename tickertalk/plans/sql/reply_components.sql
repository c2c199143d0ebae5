-- A name only spreads to greater names, which is all that the least name of a component needs.
WITH RECURSIVE comments AS MATERIALIZED ({{latest_comments}}),
parents AS (
    SELECT 't1_' || comment_id AS parent_id, author FROM comments
    UNION ALL SELECT 't3_' || post_id, author FROM ({{latest_posts}})
),
replies AS (SELECT c.author AS a, p.author AS b FROM comments c JOIN parents p USING (parent_id) WHERE c.author <> p.author),
links AS MATERIALIZED (SELECT a, b FROM replies UNION SELECT b, a FROM replies),
reached AS (
    SELECT a AS author, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = author WHERE b > origin
)
SELECT author, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS members FROM reached GROUP BY author
