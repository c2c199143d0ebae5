WITH posts AS ({{sanitized_posts}})
{{post_stats}}
