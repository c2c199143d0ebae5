CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN [] ELSE string_split(rtrim(text, ' '), ' ') END
