WITH records AS (
    SELECT *
    FROM timed_prices
    QUALIFY step = 1 OR cents < min(cents) OVER (
        PARTITION BY link ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT
    id, link, observed_at, price,
    lag(price) OVER along AS previous_low,
    date_diff('second', lag(observed_at) OVER along, observed_at) AS record_seconds
FROM records
WINDOW along AS (PARTITION BY link ORDER BY step)
QUALIFY previous_low IS NOT NULL
