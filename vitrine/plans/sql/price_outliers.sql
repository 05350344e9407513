WITH centred AS (
    SELECT id, link, cents, median(cents) OVER own AS middle
    FROM priced
    WINDOW own AS (PARTITION BY link)
    QUALIFY count(*) OVER own >= 5
),
spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY link) AS deviation FROM centred
)
SELECT
    id, link, cents / 100 AS price,
    middle / 100 AS median_price,
    deviation / 100 AS median_deviation
FROM spread
WHERE abs(cents - middle) > greatest(6 * deviation, middle / 2)
