WITH posts AS (SELECT * FROM ({{checked_post_records}}) WHERE reason IS NULL)
{{post_stats}}
