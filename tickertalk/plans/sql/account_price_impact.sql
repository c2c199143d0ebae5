SELECT username, count(*) AS days, count(*) FILTER (change > 0) AS rises, avg(change) AS mean_return
FROM (SELECT DISTINCT username, posted_at::DATE AS tweet_day FROM tweets) JOIN ({{coin_returns}}) ON day = tweet_day + 1
GROUP BY username
HAVING count(*) >= 3
