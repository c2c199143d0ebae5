SELECT day, {{engagement_sums}} FROM ({{sanitized_posts}}) GROUP BY day
