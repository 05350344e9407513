SELECT link, priority, produto
FROM (SELECT DISTINCT link FROM produtos)
JOIN product_rules ON contains(link, pattern)
