WITH unmatched AS (
    SELECT link, n_rows, regexp_extract_all(lower(strip_accents(link)), '[a-z0-9]+') AS words
    FROM link_products WHERE priority IS NULL
),
names AS (
    SELECT
        produto,
        list_distinct(regexp_extract_all(lower(strip_accents(produto)), '[a-z0-9]+')) AS own
    FROM (SELECT DISTINCT produto FROM product_rules)
),
best AS (
    SELECT
        link,
        produto AS suggestion,
        len(list_intersect(own, words)) AS shared,
        shared / len(own) AS score
    FROM unmatched
    JOIN names ON len(own) > 0 AND 5 * len(list_intersect(own, words)) >= 3 * len(own)
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY score DESC, shared DESC, produto) = 1
)
SELECT link, n_rows, suggestion, score FROM unmatched LEFT JOIN best USING (link)
