WITH records AS (
    SELECT true AS in_lake, link, data, hora, repaired
    FROM lake_records
    WHERE n_fields = 5 AND link IS NOT NULL AND stamped
    UNION ALL
    SELECT
        false, link, data, hora,
        if(regexp_full_match(valor, '[0-9]{1,3}([.][0-9]{3})+[.,][0-9]{2}'),
            replace(valor[:-4], '.', '') || '.' || valor[-2:], replace(valor, ',', '.'))
    FROM produtos
),
prices AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(repaired, '[0-9]{1,9}([.][0-9]{1,2})?')
            THEN TRY_CAST(repaired AS DECIMAL(18, 2)) END AS price
    FROM records
),
keys AS (
    SELECT
        data,
        bool_and(in_lake) AS only_lake,
        bool_and(NOT in_lake) AS only_table,
        list_has_any(list(price) FILTER (in_lake), list(price) FILTER (NOT in_lake)) AS same
    FROM prices
    GROUP BY link, data, hora
)
SELECT
    data,
    count(*) FILTER (only_lake) AS lake_only,
    count(*) FILTER (only_table) AS table_only,
    count(*) FILTER (same) AS same_price,
    count(*) - lake_only - table_only - same_price AS other_price
FROM keys
GROUP BY data
