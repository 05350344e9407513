-- Positive prices at real times, each with its place in its link's order and the row before it.
SELECT
    *,
    cents / 100 AS price,
    observed_at::DATE AS price_date,
    date_trunc('week', observed_at)::DATE AS week_start,
    date_trunc('month', observed_at)::DATE AS month_start,
    row_number() OVER along AS step,
    lag(cents) OVER along AS was,
    lag(observed_at) OVER along AS was_at
FROM timed
WHERE cents > 0
WINDOW along AS (PARTITION BY link ORDER BY observed_at, id)
