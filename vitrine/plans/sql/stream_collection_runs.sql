WITH pauses AS (
    SELECT
        *,
        date_diff('second', lag(observed_at) OVER along, observed_at) > 1800 AS after_pause
    FROM timed
    WINDOW along AS (PARTITION BY shop ORDER BY observed_at, id)
)
SELECT
    shop AS site,
    min(observed_at) AS started_at,
    max(observed_at) AS ended_at,
    count(*) AS n_obs,
    count(*) FILTER (cents IS NULL) AS n_bad_price
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY shop ORDER BY observed_at, id) AS run
    FROM pauses
)
GROUP BY shop, run
