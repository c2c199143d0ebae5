WITH volumes AS ({{current_volume}}),
calendar AS (SELECT min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day FROM volumes),
lagged AS (
    SELECT day, coalesce(volume, 0) AS volume, unnest(range(-14, 15))::INT AS lag_days FROM calendar LEFT JOIN volumes USING (day)
),
pairs AS (SELECT lag_days, volume, change FROM lagged JOIN ({{coin_returns}}) r ON r.day = lagged.day + lag_days)
SELECT lag_days::INT AS lag_days, count(change) AS pairs,
    if(min(volume) < max(volume) AND min(change) < max(change), corr(volume, change), NULL) AS corr_return,
    if(min(volume) < max(volume) AND min(abs(change)) < max(abs(change)), corr(volume, abs(change)), NULL) AS corr_abs_return
FROM range(-14, 15) lags(lag_days) LEFT JOIN pairs USING (lag_days)
GROUP BY 1
