WITH after_crawl AS (
    SELECT id, site, link, data, hora, valor FROM produtos UNION ALL SELECT * FROM crawl_load
),
browsed AS (
    SELECT
        capture_id, site, link, data, hora,
        replace(whole.trimmed, '.', '') || if(site = 'Feirazul', ',', '.') || cents.trimmed AS text,
        CASE WHEN regexp_full_match(text, '[0-9]{1,3}([.][0-9]{3})+[.,][0-9]{2}')
            THEN replace(text[:-4], '.', '') || '.' || text[-2:]
            ELSE replace(text, ',', '.') END AS valor
    FROM page_prices
    WHERE fetched_at IS NOT NULL AND whole.trimmed <> '' AND cents.trimmed <> ''
),
backfill AS (
    SELECT site, link, data, hora, valor
    FROM (SELECT * FROM browser_firsts UNION ALL BY NAME SELECT * FROM browsed)
    WHERE regexp_full_match(valor, '[0-9]{1,9}([.][0-9]{1,2})?')
    QUALIFY row_number() OVER (PARTITION BY link, data, hora ORDER BY capture_id NULLS FIRST) = 1
),
loaded AS (
    SELECT * FROM after_crawl
    UNION ALL
    SELECT
        (SELECT coalesce(max(id), 0) FROM after_crawl)
            + row_number() OVER (ORDER BY data, hora, link),
        *
    FROM backfill ANTI JOIN after_crawl USING (link, data, hora)
),
labels AS (
    SELECT link, coalesce(arg_min(produto, priority), 'Outro Produto') AS produto
    FROM (SELECT DISTINCT link FROM loaded)
    LEFT JOIN product_rules ON contains(link, pattern)
    GROUP BY link
),
used AS (
    SELECT *, (TRY_CAST(valor AS DECIMAL(18, 2)) * 100)::BIGINT AS cents
    FROM loaded JOIN labels USING (link)
    WHERE regexp_full_match(valor, '[0-9]{1,9}([.][0-9]{1,2})?')
        AND len(string_split(data, '-')) = 3 AND len(string_split(hora, ':')) = 3
),
updates AS (
    SELECT
        produto,
        cents / 100 AS ultimo_valor,
        hora || ' - ' || array_to_string(list_reverse(string_split(data, '-')), '/') AS data_hora,
        min(cents) OVER own / 100 AS min_valor,
        (2 * sum(cents) OVER own + count(*) OVER own) // (2 * count(*) OVER own) / 100 AS avg_valor,
        max(cents) OVER own / 100 AS max_valor,
        min(id) OVER product AS first_id
    FROM used
    WINDOW own AS (PARTITION BY link), product AS (PARTITION BY produto)
    QUALIFY id = max(id) OVER product
)
SELECT
    'snapshot' AS mart,
    id,
    old.produto,
    coalesce(new.ultimo_valor, old.ultimo_valor) AS valor,
    coalesce(new.data_hora, old.data_hora) AS data_hora,
    coalesce(if(is_first, new.min_valor, NULL), old.min_valor) AS min_valor,
    coalesce(if(is_first, new.avg_valor, NULL), old.avg_valor) AS avg_valor,
    coalesce(if(is_first, new.max_valor, NULL), old.max_valor) AS max_valor,
    NULL::VARCHAR AS site,
    NULL::VARCHAR AS link
FROM (SELECT *, id = min(id) OVER (PARTITION BY produto) AS is_first FROM stored_snapshot) old
LEFT JOIN updates new ON new.produto = old.produto
UNION ALL
SELECT
    'snapshot',
    (SELECT coalesce(max(id), 0) FROM stored_snapshot) + row_number() OVER (ORDER BY first_id),
    * EXCLUDE (first_id),
    NULL,
    NULL
FROM updates ANTI JOIN stored_snapshot USING (produto)
UNION ALL
SELECT
    'history',
    id,
    produto,
    cents / 100,
    data || ' ' || hora,
    min(cents) OVER so_far / 100,
    (2 * sum(cents) OVER so_far + count(*) OVER so_far) // (2 * count(*) OVER so_far) / 100,
    max(cents) OVER so_far / 100,
    site,
    link
FROM used
WINDOW so_far AS (PARTITION BY link ORDER BY id)
