WITH messages AS ({{file_tweets}})
{{tag_scores}}
