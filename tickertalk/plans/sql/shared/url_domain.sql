nullif(lower(regexp_extract(url, '^[Hh][Tt][Tt][Pp][Ss]?://([A-Za-z0-9.-]+)', 1)), '')
