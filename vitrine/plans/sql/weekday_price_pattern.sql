SELECT
    shop AS site,
    isodow(observed_at)::INTEGER AS weekday_no,
    hour(observed_at)::INTEGER AS hour_no,
    count(*) AS n_obs,
    avg(cents / mean) AS mean_relative_price,
    count(*) FILTER (cents < was) AS n_cuts,
    count(*) FILTER (cents > was) AS n_rises
FROM (SELECT *, avg(cents) OVER (PARTITION BY link) AS mean FROM timed_prices)
GROUP BY 1, 2, 3
