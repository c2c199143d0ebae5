SELECT sub, {{direction}} AS direction, {{engagement_sums}}
FROM ({{latest_posts}}) LEFT JOIN ({{coin_trend}}) ON day = {{created_day}}
GROUP BY 1, 2
