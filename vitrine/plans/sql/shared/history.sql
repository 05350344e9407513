SELECT
    id,
    produto,
    cents / 100 AS valor_atual,
    data || ' ' || hora AS data_hora,
    min(cents) OVER so_far / 100 AS min_valor,
    (2 * sum(cents) OVER so_far + count(*) OVER so_far) // (2 * count(*) OVER so_far) / 100
        AS avg_valor,
    max(cents) OVER so_far / 100 AS max_valor
FROM priced
JOIN link_products USING (link)
WHERE stamped
WINDOW so_far AS (PARTITION BY link ORDER BY id)
