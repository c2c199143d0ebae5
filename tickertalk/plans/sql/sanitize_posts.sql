SELECT post_id, author, strftime(make_timestamp(created * 1000000), '%Y/%m/%d %H:%M:%S') AS created,
    ups, downs, score, url, {{url_domain}} AS domain, num_comments, sub
FROM forum_posts
