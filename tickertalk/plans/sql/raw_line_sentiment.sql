WITH messages AS (SELECT line AS text FROM tweet_lines)
{{tag_scores}}
