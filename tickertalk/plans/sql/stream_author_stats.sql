SELECT coalesce(author, '') AS author, {{engagement_sums}} FROM ({{latest_posts}}) GROUP BY 1
