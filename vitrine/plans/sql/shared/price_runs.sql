-- Maximal stretches of one price.
SELECT
    link,
    run,
    any_value(cents) AS cents,
    arg_min(id, step) AS first_id,
    min(observed_at) AS started_at,
    max(observed_at) AS last_seen_at,
    count(*) AS n_obs
FROM (
    SELECT *, count_if(cents IS DISTINCT FROM was) OVER (PARTITION BY link ORDER BY step) AS run
    FROM timed_prices
)
GROUP BY link, run
