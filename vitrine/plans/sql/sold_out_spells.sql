WITH stocks AS (
    SELECT capture_id, arg_min(trimmed, position) AS stock
    FROM page_tags WHERE list_contains(classes, 'estoque') GROUP BY capture_id
),
states AS (
    SELECT
        capture_id, url, fetched_at, stock,
        row_number() OVER along AS step,
        lead(fetched_at) OVER along AS next_at,
        count(*) FILTER (stock <> 'Esgotado') OVER along AS spell
    FROM stocks JOIN page_captures USING (capture_id)
    WHERE stock <> '' AND fetched_at IS NOT NULL
    WINDOW along AS (PARTITION BY url ORDER BY fetched_at, capture_id)
)
SELECT
    arg_min(capture_id, step) AS first_capture_id,
    url,
    min(fetched_at) AS sold_out_at,
    max(fetched_at) AS last_seen_at,
    last(next_at ORDER BY step) AS back_at,
    count(*) AS n_captures
FROM states
WHERE stock = 'Esgotado'
GROUP BY url, spell
