SELECT word, count(*) AS n FROM (SELECT unnest({{verbatim_words}}) AS word FROM ({{dated_text}})) GROUP BY word
