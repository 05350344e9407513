WITH contests AS (
    SELECT
        rule_matches.priority, link_products.priority AS winner, count(*) AS links, sum(n_rows) AS n
    FROM rule_matches JOIN link_products USING (link)
    GROUP BY ALL
)
SELECT
    priority,
    produto,
    coalesce(sum(links), 0)::BIGINT AS links_matched,
    coalesce(sum(links) FILTER (winner = priority), 0)::BIGINT AS links_won,
    coalesce(sum(n) FILTER (winner = priority), 0)::BIGINT AS rows_won,
    CASE WHEN links_matched = 0 THEN 'dead' WHEN links_won = 0 THEN 'shadowed' ELSE 'active' END
        AS status,
    first(winner ORDER BY links DESC, winner) FILTER (winner <> priority) AS beaten_by
FROM product_rules LEFT JOIN contests USING (priority)
GROUP BY priority, produto
