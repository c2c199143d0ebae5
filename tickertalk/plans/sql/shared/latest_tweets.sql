SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC) = 1
