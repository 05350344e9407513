SELECT id, capture_id, link, valor, coalesce(html, '') <> '' AS has_html
FROM produtos
JOIN page_captures
    ON link = url
    AND data = strftime(fetched_at, '%Y-%m-%d')
    AND hora = strftime(fetched_at, '%H:%M:%S')
