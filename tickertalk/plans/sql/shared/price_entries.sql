WITH documents AS (SELECT *, if(json_valid(body), body, 'null')::JSON AS j FROM price_files),
entries AS (
    SELECT market, asset, fetched_at, unnest(json_keys(j, '$.bpi')) AS d, unnest(json_extract_string(j, '$.bpi.*')) AS p
    FROM documents WHERE asset = 'coin'
    UNION ALL
    SELECT market, asset, fetched_at, r->>0, r->>6
    FROM (SELECT *, unnest(json_extract(j, '$.dataset.data[*]')) AS r FROM documents WHERE asset = 'gold')
)
SELECT market, asset, try_cast(d AS DATE) AS day, try_cast(p AS DOUBLE) AS price, fetched_at
FROM entries
WHERE regexp_full_match(d, '\d{4}-\d\d-\d\d') AND day IS NOT NULL
