SELECT
    (SELECT coalesce(max(id), 0) FROM produtos)
        + row_number() OVER (ORDER BY data, hora, link) AS id,
    *
FROM browser_firsts ANTI JOIN produtos USING (link, data, hora)
