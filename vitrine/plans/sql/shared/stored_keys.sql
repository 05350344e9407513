SELECT
    link, data, hora,
    count(*) AS n_rows,
    count(DISTINCT [valor]) AS n_prices,
    min(id) AS first_id,
    max(id) AS last_id,
    first(valor ORDER BY id) AS first_valor
FROM produtos
GROUP BY link, data, hora
