count(*) AS posts,
coalesce(sum(ups), 0)::BIGINT AS ups,
coalesce(sum(downs), 0)::BIGINT AS downs,
coalesce(sum(score), 0)::BIGINT AS score,
coalesce(sum(num_comments), 0)::BIGINT AS comments
