regexp_extract_all(regexp_replace(lower(text), '[,.!?;"]', '', 'g'), '[^[:space:]]+')
