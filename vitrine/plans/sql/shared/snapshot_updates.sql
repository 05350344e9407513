-- Each product's last row, with the statistics of that row's link.
SELECT
    produto,
    cents / 100 AS ultimo_valor,
    hora || ' - ' || array_to_string(list_reverse(string_split(data, '-')), '/') AS data_hora,
    min(cents) OVER own / 100 AS min_valor,
    (2 * sum(cents) OVER own + count(*) OVER own) // (2 * count(*) OVER own) / 100 AS avg_valor,
    max(cents) OVER own / 100 AS max_valor,
    min(id) OVER (PARTITION BY produto) AS first_id,
    id AS last_id
FROM priced
JOIN link_products USING (link)
WHERE stamped
WINDOW own AS (PARTITION BY link)
QUALIFY id = max(id) OVER (PARTITION BY produto)
