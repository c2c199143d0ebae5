SELECT domain, {{engagement_sums}} FROM ({{sanitized_posts}}) GROUP BY domain
