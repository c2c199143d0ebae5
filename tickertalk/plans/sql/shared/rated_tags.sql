-- One row per occurrence of a lexicon tag in `messages`, with the sentiment of its message.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS message FROM messages),
tags AS (SELECT *, ltrim(unnest({{hashtags}}), '#') AS tag FROM numbered)
SELECT tags.*, (sum(polarity) OVER (PARTITION BY message))::BIGINT AS sentiment
FROM tags JOIN ({{lexicon}}) ON tag = word
