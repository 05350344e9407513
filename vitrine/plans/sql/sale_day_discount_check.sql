SELECT
    link,
    usual / 100 AS usual_price,
    run_up / 100 AS run_up_price,
    sale / 100 AS sale_price,
    CASE
        WHEN 100 * sale <= 95 * usual THEN 'real'
        WHEN 100 * sale <= 95 * run_up THEN 'inflated'
        ELSE 'none'
    END AS verdict
FROM (
    SELECT
        link,
        median(cents) FILTER (DATE '2023-11-24' - price_date BETWEEN 15 AND 60) AS usual,
        median(cents) FILTER (DATE '2023-11-24' - price_date BETWEEN 1 AND 14) AS run_up,
        min(cents) FILTER (price_date = DATE '2023-11-24') AS sale
    FROM timed_prices
    GROUP BY link
)
WHERE usual + run_up + sale IS NOT NULL
