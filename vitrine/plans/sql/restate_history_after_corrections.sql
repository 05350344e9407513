WITH corrected AS (
    SELECT id, link, data, hora, coalesce((new_valor::DECIMAL(18, 2) * 100)::BIGINT, cents) AS cents
    FROM parsed LEFT JOIN corrections USING (id)
    WHERE stamped
),
restated AS (
    SELECT
        id,
        produto,
        cents / 100 AS valor_atual,
        data || ' ' || hora AS data_hora,
        min(cents) OVER so_far / 100 AS min_valor,
        (2 * sum(cents) OVER so_far + count(*) OVER so_far) // (2 * count(*) OVER so_far) / 100
            AS avg_valor,
        max(cents) OVER so_far / 100 AS max_valor
    FROM corrected JOIN link_products USING (link)
    WHERE cents IS NOT NULL
    WINDOW so_far AS (PARTITION BY link ORDER BY id)
)
SELECT
    new.*,
    CASE WHEN old.id IS NULL THEN 'inserted' WHEN new = old THEN 'unchanged' ELSE 'updated' END
        AS change
FROM restated new LEFT JOIN history old ON old.id = new.id
