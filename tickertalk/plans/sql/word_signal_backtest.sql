WITH outcomes AS (
    SELECT a.close_day AS day, b.price / a.price - 1 AS next_return
    FROM coin_closes a JOIN coin_closes b ON b.close_day = a.close_day + 1
    WHERE isfinite(a.price) AND isfinite(b.price) AND a.price > 0 AND b.price > 0
), uses AS (
    SELECT day, (next_return > 0)::INT AS rose, unnest(regexp_extract_all(text, '[^[:space:]]+')) AS word
    FROM ({{dated_text}}) JOIN outcomes USING (day)
    UNION ALL
    SELECT day, NULL, NULL FROM outcomes
), rated AS (
    SELECT day,
        avg(rose) OVER (PARTITION BY word ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rate,
        avg(rose) OVER (ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS base_rate
    FROM uses
), decided AS (
    SELECT day, next_return, avg(rate) AS signal, base_rate, coalesce(signal - base_rate > 1e-9, false) AS invested
    FROM rated JOIN outcomes USING (day) GROUP BY day, next_return, base_rate
)
SELECT *, product(if(invested, 1 + next_return, 1)) OVER (ORDER BY day) AS equity,
    product(1 + next_return) OVER (ORDER BY day) AS hold_equity
FROM decided
