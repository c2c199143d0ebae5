SELECT * EXCLUDE (fetched_at) FROM ({{latest_posts}})
WHERE sub IN ('coin', 'altcoins', 'economy', 'coinfans') AND created BETWEEN 1420070400 AND 1492537581
