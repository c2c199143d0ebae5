SELECT author, {{engagement_sums}} FROM ({{sanitized_posts}}) GROUP BY author
