-- The rows that loading the crawler's lake adds once the watched pages have been appended to it.
WITH records AS (
    SELECT 0 AS part, file_name, line_no, site, link, data, hora, dotted AS valor
    FROM lake_records
    WHERE lake = 'crawler' AND n_fields = 5 AND link IS NOT NULL AND stamped
    UNION ALL
    SELECT 1, '', capture_id, site, link, data, hora, replace(valor, ',', '.') FROM crawled
),
firsts AS (
    SELECT site, link, data, hora, valor
    FROM records
    WHERE regexp_full_match(valor, '[0-9]{1,9}([.][0-9]{1,2})?')
    QUALIFY row_number() OVER (PARTITION BY link, data, hora ORDER BY part, file_name, line_no) = 1
)
SELECT
    (SELECT coalesce(max(id), 0) FROM produtos)
        + row_number() OVER (ORDER BY data, hora, link) AS id,
    *
FROM firsts ANTI JOIN produtos USING (link, data, hora)
