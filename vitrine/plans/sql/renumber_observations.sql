SELECT
    id AS old_id,
    row_number() OVER (ORDER BY data, hora, link, id) AS new_id,
    site, link, data, hora, valor
FROM produtos
