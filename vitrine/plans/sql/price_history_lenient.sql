SELECT
    id,
    produto,
    cents / 100 AS valor_atual,
    data || ' ' || hora AS data_hora,
    coalesce(min(cents) OVER so_far, 0) / 100 AS min_valor,
    coalesce(
        (2 * sum(cents) OVER so_far + count(cents) OVER so_far)
            // nullif(2 * count(cents) OVER so_far, 0),
        0
    ) / 100 AS avg_valor,
    coalesce(max(cents) OVER so_far, 0) / 100 AS max_valor
FROM parsed
JOIN link_products USING (link)
WINDOW so_far AS (PARTITION BY link ORDER BY id)
