SELECT
    id, link, observed_at,
    max(observed_at) OVER (
        PARTITION BY link ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before,
    date_diff('second', observed_at, newest_before) AS seconds_late,
    id = max(id) OVER (PARTITION BY link) AS is_last
FROM timed
QUALIFY seconds_late > 0
