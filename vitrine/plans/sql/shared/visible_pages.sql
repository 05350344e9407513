SELECT
    *,
    CASE
        WHEN contains(url, 'feirazul.example') THEN 'Feirazul'
        WHEN contains(url, 'lojavento.example') THEN 'Lojavento'
    END AS site,
    strftime(fetched_at, '%Y-%m-%d') AS data,
    strftime(fetched_at, '%H:%M:%S') AS hora,
    regexp_replace(
        html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script\s*>|$)|<style\b.*?(</style\s*>|$)', '', 'g'
    ) AS markup
FROM page_captures
