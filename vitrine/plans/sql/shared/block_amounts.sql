-- The well-formed amounts in each page's main price block and former price block.
WITH kinds(token, closing) AS (VALUES ('preco', '</div>'), ('antes', '</s>')),
starts AS (
    SELECT capture_id, token, closing, min(position) AS opens
    FROM page_tags JOIN kinds ON list_contains(classes, token)
    GROUP BY ALL
),
blocks AS (
    SELECT capture_id, token, opens, min(position) AS closes
    FROM starts JOIN page_tags USING (capture_id)
    WHERE position > opens AND tag = closing
    GROUP BY ALL
),
amounts AS (
    SELECT
        capture_id,
        token,
        replace(arg_min(trimmed, position) FILTER (
            list_has_any(classes, ['andes-money-amount__fraction', 'a-price-whole'])
        ), '.', '') || '.' || coalesce(arg_min(trimmed, position) FILTER (
            list_has_any(classes, ['andes-money-amount__cents', 'a-price-fraction'])
        ), '00') AS amount
    FROM blocks JOIN page_tags USING (capture_id)
    WHERE position >= opens AND position < closes
    GROUP BY ALL
)
SELECT
    capture_id, token, url, fetched_at, data, hora, amount,
    (TRY_CAST(amount AS DECIMAL(18, 2)) * 100)::BIGINT AS amount_cents
FROM amounts JOIN visible_pages USING (capture_id)
WHERE fetched_at IS NOT NULL AND regexp_full_match(amount, '[0-9]{1,9}([.][0-9]{1,2})?')
