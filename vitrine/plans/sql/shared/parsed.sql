-- Every observation with its price in cents and its time, each null if unreadable.
SELECT
    *,
    CASE WHEN regexp_full_match(valor, '[0-9]{1,9}([.][0-9]{1,2})?')
        THEN (TRY_CAST(valor AS DECIMAL(18, 2)) * 100)::BIGINT END AS cents,
    len(string_split(data, '-')) = 3 AND len(string_split(hora, ':')) = 3 AS stamped,
    CASE WHEN regexp_full_match(data || ' ' || hora, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        AND data NOT LIKE '0000%'
        THEN try_strptime(data || ' ' || hora, '%Y-%m-%d %H:%M:%S') END AS observed_at,
    coalesce(nullif(site, ''), 'unknown') AS shop
FROM produtos
