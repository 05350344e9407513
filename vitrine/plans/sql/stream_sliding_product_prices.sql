SELECT
    produto,
    window_start,
    count(*) AS n_obs,
    min(price) AS low_price,
    avg(cents) / 100 AS mean_price,
    max(price) AS high_price
FROM (
    SELECT
        *,
        price_date + to_hours(hour(observed_at) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM timed_prices JOIN link_products USING (link)
)
GROUP BY produto, window_start
