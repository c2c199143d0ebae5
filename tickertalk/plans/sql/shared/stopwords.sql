SELECT regexp_replace(lower(line), '[,.!?;"]', '', 'g') FROM lookup_lines WHERE list_name = 'stop'
