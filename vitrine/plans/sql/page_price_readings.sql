SELECT
    capture_id,
    site,
    CASE WHEN site = 'Feirazul' THEN
        replace(nullif(whole.text, ''), '.', '') || '.' || coalesce(nullif(cents.text, ''), '00')
    END AS crawler_valor,
    replace(nullif(whole.trimmed, ''), '.', '') || if(site = 'Feirazul', ',', '.')
        || nullif(cents.trimmed, '') AS browser_valor,
    amount AS main_valor
FROM page_prices
LEFT JOIN (SELECT capture_id, amount FROM block_amounts WHERE token = 'preco') USING (capture_id)
WHERE site IS NOT NULL AND fetched_at IS NOT NULL
