WITH RECURSIVE spellings AS (
    SELECT url AS spelling, regexp_replace(url, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare
    FROM (
        SELECT url FROM watchlist UNION SELECT unnest([from_url, to_url]) FROM redirect_hops
    )
),
cleaned AS (
    SELECT
        spelling,
        [
            piece FOR piece IN string_split(regexp_extract(bare, '^[^?#]*[?]([^#]*)', 1), '&')
            IF piece <> '' AND split_part(piece, '=', 1) NOT IN ('ref', 'busca', 'rastro')
        ] AS kept,
        regexp_extract(bare, '^[^?#]*')
            || if(len(kept) = 0, '', '?' || array_to_string(kept, '&')) AS address
    FROM spellings
),
targets AS (
    SELECT a.address, first(b.address ORDER BY seen_at DESC, b.address) AS target
    FROM redirect_hops
    JOIN cleaned a ON a.spelling = from_url
    JOIN cleaned b ON b.spelling = to_url
    WHERE a.address <> b.address
    GROUP BY a.address
),
ended(address, final_url) AS (
    SELECT * FROM targets WHERE target NOT IN (SELECT address FROM targets)
    UNION ALL
    SELECT targets.address, final_url FROM targets JOIN ended ON target = ended.address
)
SELECT
    coalesce(final_url, address) AS url,
    count(*) AS n_entries,
    count(final_url) AS n_redirected,
    bool_or(target IS NOT NULL AND final_url IS NULL) AS loops
FROM watchlist
JOIN cleaned ON spelling = watchlist.url
LEFT JOIN targets USING (address)
LEFT JOIN ended USING (address)
GROUP BY 1
