SELECT * EXCLUDE (day, reason) FROM ({{checked_post_records}}) WHERE reason IS NULL
