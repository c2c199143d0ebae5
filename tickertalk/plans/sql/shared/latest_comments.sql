SELECT * FROM forum_comments QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1
