SELECT
    link,
    max(observed_at) AS observed_at,
    now / 100 AS price,
    count(*) AS n_obs,
    median(cents) / 100 AS median_price,
    count(*) FILTER (cents < now) / count(*) AS cheaper_share,
    max(observed_at) FILTER (cents < now) AS last_cheaper_at
FROM (SELECT *, arg_max(cents, step) OVER (PARTITION BY link) AS now FROM timed_prices)
GROUP BY link, now
