SELECT *, {{created_day}} AS day, {{url_domain}} AS domain FROM ({{latest_posts}})
