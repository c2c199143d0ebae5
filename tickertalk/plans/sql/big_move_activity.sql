WITH events AS (
    SELECT day, if(change > 0, 'up', 'down') AS direction, unnest(range(-7, 8))::INT AS offset_days
    FROM ({{coin_returns}}) WHERE change >= 0.1::DOUBLE OR change <= -0.1::DOUBLE
)
SELECT direction, offset_days, count(*) AS events, avg(coalesce(volume, 0)) AS mean_volume
FROM events LEFT JOIN ({{current_volume}}) v ON v.day = events.day + offset_days
GROUP BY ALL
