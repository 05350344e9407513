WITH shown AS (
    SELECT capture_id, url AS link, data, hora, amount, amount_cents
    FROM block_amounts
    WHERE token = 'preco'
    QUALIFY capture_id = min(capture_id) OVER (PARTITION BY url, data, hora)
)
SELECT id, capture_id, valor AS old_valor, amount AS new_valor
FROM parsed JOIN shown USING (link, data, hora)
WHERE cents IS DISTINCT FROM amount_cents
