SELECT capture_id, url, fetched_at, site
FROM visible_pages
WHERE split_part(url, '#', 1) IN (SELECT split_part(url, '#', 1) FROM watchlist)
