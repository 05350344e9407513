SELECT
    shop AS site,
    produto,
    month_start,
    count(*) AS n_obs,
    count(DISTINCT link) AS n_links,
    min(price) AS min_valor,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_valor,
    max(price) AS max_valor
FROM timed_prices JOIN link_products USING (link)
GROUP BY CUBE (shop, produto, month_start)
HAVING count(*) > 0
