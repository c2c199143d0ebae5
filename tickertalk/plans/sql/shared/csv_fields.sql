CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1),
    lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field))
END
