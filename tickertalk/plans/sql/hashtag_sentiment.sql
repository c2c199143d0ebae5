WITH messages AS ({{latest_tweets}})
{{tag_scores}}
