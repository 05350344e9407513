SELECT
    link,
    count(*) AS n_obs,
    regr_intercept(cents, days) / 100 AS start_price,
    regr_slope(cents, days) / 100 AS slope_per_day,
    if(min(cents) = max(cents), NULL, regr_r2(cents, days)) AS r_squared
FROM (
    SELECT
        *,
        date_diff('second', min(observed_at) OVER (PARTITION BY link), observed_at) / 86400 AS days
    FROM timed_prices
)
GROUP BY link
HAVING max(days) > 0
