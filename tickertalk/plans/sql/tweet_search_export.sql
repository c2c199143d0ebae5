SELECT term, tweet_id, username,
    row_number() OVER (PARTITION BY term, username ORDER BY posted_at DESC NULLS LAST, tweet_id DESC) AS position,
    posted_at, retweets, favorites, text
FROM (
    SELECT *, unnest(['coin', 'gold', 'wallet', 'tax', 'ledger']) AS term
    FROM (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY fetched_at DESC) = 1)
)
WHERE list_contains([lower(word) FOR word IN regexp_extract_all(text, '[A-Za-z0-9_]+')], term)
