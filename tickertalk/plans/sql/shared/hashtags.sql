list_transform(regexp_extract_all(text, '(?:^|[[:space:]])(#+[A-Za-z0-9_-]+)', 1), lambda found: lower(found))
