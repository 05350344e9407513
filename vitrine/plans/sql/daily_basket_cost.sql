WITH lows AS (
    SELECT produto, price_date AS seen_on, min(cents) AS cents FROM product_prices GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(seen_on), max(seen_on), INTERVAL 1 DAY))::DATE AS price_date
    FROM lows
),
costs AS (
    SELECT price_date, produto, arg_max(cents, seen_on) AS cents, max(seen_on) AS seen_on
    FROM calendar JOIN lows ON seen_on <= price_date
    GROUP BY price_date, produto
)
SELECT
    price_date,
    count(*) AS n_products,
    count(*) FILTER (seen_on = price_date) AS n_fresh,
    sum(cents) / 100 AS basket_cost
FROM costs
GROUP BY price_date
