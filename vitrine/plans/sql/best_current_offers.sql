WITH offers AS (
    SELECT * FROM product_prices QUALIFY step = max(step) OVER (PARTITION BY link)
)
SELECT
    produto,
    row_number() OVER (PARTITION BY produto ORDER BY cents, link)::INTEGER AS place,
    link, site, observed_at, price,
    count(*) OVER (PARTITION BY produto) AS n_offers
FROM offers
WHERE date_diff('second', observed_at, (SELECT max(observed_at) FROM timed_prices)) <= 604800
QUALIFY place <= 3
