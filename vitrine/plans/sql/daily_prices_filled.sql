WITH closes AS (
    SELECT link, price_date, arg_max(price, step) AS price, arg_max(id, step) AS source_id
    FROM timed_prices GROUP BY link, price_date
),
calendar AS (
    SELECT
        link, unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY link
)
SELECT
    calendar.link, day AS price_date, price, source_id,
    (day - closes.price_date)::INTEGER AS age_days
FROM calendar ASOF JOIN closes ON closes.link = calendar.link AND day >= closes.price_date
