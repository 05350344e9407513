SELECT timed_prices.*, produto
FROM timed_prices
JOIN link_products USING (link)
WHERE priority IS NOT NULL
