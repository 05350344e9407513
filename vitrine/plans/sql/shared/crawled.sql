-- What the crawler reads off the watched pages.
SELECT
    capture_id, site, link, data, hora,
    replace(whole.text, '.', '') || '.' || coalesce(nullif(cents.text, ''), '00') AS valor
FROM page_prices
WHERE site = 'Feirazul' AND fetched_at IS NOT NULL AND whole.text <> ''
    AND split_part(url, '#', 1) IN (SELECT split_part(url, '#', 1) FROM watchlist)
