WITH pieces AS (
    SELECT
        *,
        regexp_extract(link, '^[^?#]*') AS page,
        [
            piece FOR piece IN string_split(regexp_extract(link, '^[^?#]*[?]([^#]*)', 1), '&')
            IF piece <> '' AND split_part(piece, '=', 1) NOT IN ('ref', 'busca', 'rastro')
        ] AS kept
    FROM priced
)
SELECT
    if(len(kept) = 0, page, page || '?' || array_to_string(kept, '&')) AS address,
    count(DISTINCT link) AS n_links,
    count(*) AS n_obs,
    min(cents) / 100 AS min_valor,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_valor,
    max(cents) / 100 AS max_valor,
    arg_max(cents, id) / 100 AS ultimo_valor
FROM pieces
GROUP BY address
