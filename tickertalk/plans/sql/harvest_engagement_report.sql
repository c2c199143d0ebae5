WITH posts AS (SELECT *, {{created_day}} AS day, {{url_domain}} AS domain FROM ({{threads}}))
{{post_stats}}
