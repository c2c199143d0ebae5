SELECT hashtag, count(*) AS n FROM ({{hashtag_uses}}) GROUP BY hashtag
