SELECT
    capture_id, site, link, data, hora,
    replace(nullif(whole.trimmed, ''), '.', '') || '.'
        || coalesce(nullif(cents.trimmed, ''), if(site = 'Feirazul', '00', NULL)) AS valor
FROM page_prices
WHERE fetched_at IS NOT NULL AND valor IS NOT NULL
