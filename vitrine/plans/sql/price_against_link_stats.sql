SELECT
    id,
    link,
    cents / 100 AS price,
    low / 100 AS min_valor,
    mean / 100 AS avg_valor,
    high / 100 AS max_valor,
    (cents - low) / nullif(high - low, 0) AS range_position
FROM parsed
LEFT JOIN (
    SELECT
        link,
        min(cents) AS low,
        (2 * sum(cents) + count(*)) // (2 * count(*)) AS mean,
        max(cents) AS high
    FROM priced GROUP BY link
) USING (link)
