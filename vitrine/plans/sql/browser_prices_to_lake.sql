SELECT
    site, link, data, hora,
    replace(whole.trimmed, '.', '') || if(site = 'Feirazul', ',', '.') || cents.trimmed AS valor
FROM page_prices
WHERE fetched_at IS NOT NULL AND whole.trimmed <> '' AND cents.trimmed <> ''
