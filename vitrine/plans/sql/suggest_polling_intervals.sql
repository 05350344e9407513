SELECT
    link,
    count(*) AS n_polls,
    count(*) FILTER (cents <> was) AS n_changes,
    avg(date_diff('second', was_at, observed_at)) AS mean_interval,
    86400 * ln((n_polls + 0.5) / (n_polls - n_changes + 0.5)) / mean_interval AS changes_per_day,
    if(n_changes = 0, 604800, greatest(3600, least(604800, 86400 / changes_per_day / 4)))
        AS suggested_interval
FROM timed_prices
WHERE observed_at > was_at
GROUP BY link
