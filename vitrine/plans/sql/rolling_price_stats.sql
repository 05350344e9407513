SELECT
    id, observed_at, price,
    count(*) OVER past AS n_obs,
    min(price) OVER past AS low_price,
    avg(cents) OVER past / 100 AS mean_price,
    max(price) OVER past AS high_price
FROM timed_prices
WINDOW past AS (
    PARTITION BY link ORDER BY observed_at
    RANGE BETWEEN INTERVAL 2591999 SECOND PRECEDING AND CURRENT ROW
)
