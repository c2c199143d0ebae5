-- The words of the dated text, scored against `trend`.
SELECT word, count(*) AS n, coalesce(sum(weight), 0)::BIGINT AS score
FROM (SELECT day, unnest(regexp_extract_all(text, '[^[:space:]]+')) AS word FROM ({{dated_text}}))
LEFT JOIN trend USING (day)
GROUP BY word
