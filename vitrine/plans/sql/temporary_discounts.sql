SELECT
    first_id, link, started_at, ended_at,
    earlier / 100 AS price_before, cents / 100 AS price, later / 100 AS price_after
FROM (
    SELECT
        *,
        lag(cents) OVER along AS earlier,
        lead(cents) OVER along AS later,
        lead(started_at) OVER along AS ended_at
    FROM price_runs
    WINDOW along AS (PARTITION BY link ORDER BY run)
)
WHERE 100 * cents <= 95 * earlier AND 100 * cents <= 95 * later
    AND date_diff('second', started_at, ended_at) <= 604800
