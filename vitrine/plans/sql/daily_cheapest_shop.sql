SELECT
    produto,
    price_date,
    min(price) FILTER (site = 'Feirazul') AS feirazul_price,
    min(price) FILTER (site = 'Lojavento') AS lojavento_price,
    CASE sign(feirazul_price - lojavento_price)
        WHEN -1 THEN 'Feirazul' WHEN 1 THEN 'Lojavento' WHEN 0 THEN 'tie'
    END AS cheaper_site,
    first(link ORDER BY cents, link) AS best_link
FROM product_prices
WHERE site IN ('Feirazul', 'Lojavento')
GROUP BY produto, price_date
