SELECT
    site, link, data, hora, valor,
    CASE WHEN regexp_full_match(data, '\d{4}-\d\d-\d\d')
        AND TRY_CAST(data AS DATE) >= DATE '0001-01-01'
        THEN data[:7] ELSE 'unknown' END AS obs_month,
    count(*) AS copies
FROM lake_records
WHERE n_fields = 5 AND fields <> ['site', 'link', 'data', 'hora', 'valor']
GROUP BY ALL
