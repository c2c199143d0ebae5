WITH closes AS ({{positive_closes}}),
calendar AS (
    SELECT series, base, first_day + unnest(range(last_day - first_day + 1))::INT AS day
    FROM (SELECT series, min(day) AS first_day, max(day) AS last_day, arg_min(price, day) AS base FROM closes GROUP BY ALL)
)
SELECT c.series, c.day, price, (c.day - closes.day)::INT AS age_days, 100 * price / base AS rebased
FROM calendar c ASOF JOIN closes ON c.series = closes.series AND c.day >= closes.day
