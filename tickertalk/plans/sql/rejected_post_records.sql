SELECT file_name, record_no, reason FROM ({{checked_post_records}}) WHERE reason IS NOT NULL
