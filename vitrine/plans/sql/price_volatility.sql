SELECT
    link,
    count(*) AS n_obs,
    count(*) FILTER (cents > was) AS n_rises,
    count(*) FILTER (cents < was) AS n_cuts,
    stddev_samp(ln(cents / was)) AS volatility,
    max(1 - cents / peak) AS max_drawdown
FROM (SELECT *, max(cents) OVER (PARTITION BY link ORDER BY step) AS peak FROM timed_prices)
GROUP BY link
