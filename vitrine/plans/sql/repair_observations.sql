WITH repaired AS (
    SELECT
        id, nullif(site, '') AS site, link,
        if(regexp_full_match(data, '\d\d/\d\d/\d{4}'),
            data[7:] || '-' || data[4:5] || '-' || data[:2], data) || ' ' || hora AS stamp,
        if(regexp_full_match(valor, '[0-9]{1,3}([.][0-9]{3})+[.,][0-9]{2}'),
            replace(valor[:-4], '.', '') || '.' || valor[-2:], replace(valor, ',', '.')) AS price
    FROM produtos
)
SELECT
    id, site, link,
    try_strptime(stamp, '%Y-%m-%d %H:%M:%S') AS observed_at,
    TRY_CAST(price AS DECIMAL(18, 2)) AS valor
FROM repaired
WHERE regexp_full_match(price, '[0-9]{1,9}([.][0-9]{1,2})?')
    AND regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
    AND observed_at >= TIMESTAMP '0001-01-01'
QUALIFY id = min(id) OVER (PARTITION BY link, stamp)
