SELECT
    first_id,
    link,
    cents / 100 AS price,
    started_at AS valid_from,
    lead(started_at) OVER (PARTITION BY link ORDER BY run) AS valid_to,
    last_seen_at,
    n_obs
FROM price_runs
