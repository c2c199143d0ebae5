WITH split AS (
    SELECT file_name, record_no, {{csv_fields}} AS f
    FROM (SELECT *, record_text AS line FROM post_records WHERE record_no <> 1)
), typed AS (
    SELECT *,
        if(regexp_full_match(f[5], '\d{4}/\d\d?/\d\d? \d\d?:\d\d?:\d\d?'), try_strptime(f[5], '%Y/%m/%d %H:%M:%S'), NULL) AS created,
        list_transform(f, lambda v: if(regexp_full_match(v, '-?\d+'), try_cast(v AS BIGINT), NULL)) AS i
    FROM split
)
SELECT file_name, record_no, created, created::DATE AS day, f[3] AS author, f[11] AS domain,
    i[7] AS ups, i[8] AS downs, i[9] AS score, i[15] AS num_comments,
    CASE WHEN len(f) IS DISTINCT FROM 18 THEN 'fields'
         WHEN i[7] IS NULL OR i[8] IS NULL OR i[9] IS NULL OR i[15] IS NULL THEN 'measure'
         WHEN created IS NULL THEN 'created' END AS reason
FROM typed
