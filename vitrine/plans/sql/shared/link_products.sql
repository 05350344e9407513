SELECT
    link,
    min(priority) AS priority,
    coalesce(arg_min(produto, priority), 'Outro Produto') AS produto,
    count(DISTINCT produto) AS n_products,
    any_value(n_rows) AS n_rows
FROM (SELECT link, count(*) AS n_rows FROM produtos GROUP BY link)
LEFT JOIN rule_matches USING (link)
GROUP BY link
