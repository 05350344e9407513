WITH fresh AS (
    SELECT *
    FROM timed_prices
    QUALIFY coalesce(observed_at > max(observed_at) OVER (
        PARTITION BY link ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT
    id, link, observed_at, price,
    lag(id) OVER along AS previous_id,
    lag(price) OVER along AS previous_price
FROM fresh
WINDOW along AS (PARTITION BY link ORDER BY id)
QUALIFY 100 * cents <= 90 * lag(cents) OVER along
