WITH holdings AS (
    SELECT
        link, was, was_at, observed_at,
        unnest(generate_series(date_trunc('month', was_at), observed_at, INTERVAL 1 MONTH)) AS first
    FROM timed_prices
    WHERE was IS NOT NULL
),
parts AS (
    SELECT
        *,
        date_diff('second', greatest(was_at, first), least(observed_at, first + INTERVAL 1 MONTH))
            AS held
    FROM holdings
)
SELECT
    link,
    first::DATE AS month_start,
    sum(held)::BIGINT AS held_seconds,
    sum(held * was) / sum(held) / 100 AS weighted_price
FROM parts
WHERE held > 0
GROUP BY 1, 2
