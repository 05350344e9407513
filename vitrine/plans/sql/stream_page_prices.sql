SELECT site, link, data, hora, valor
FROM collected
WHERE regexp_full_match(valor, '[0-9]{1,9}([.][0-9]{1,2})?')
QUALIFY row_number() OVER (PARTITION BY link, data, hora ORDER BY capture_id) = 1
