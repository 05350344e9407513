SELECT
    link,
    price_date,
    arg_min(price, step) AS open_price,
    min(price) AS low_price,
    avg(cents) / 100 AS mean_price,
    max(price) AS high_price,
    arg_max(price, step) AS close_price,
    count(*) AS n_obs
FROM timed_prices
GROUP BY link, price_date
