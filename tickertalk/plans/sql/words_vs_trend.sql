WITH trend AS ({{coin_trend}})
{{word_scores}}
