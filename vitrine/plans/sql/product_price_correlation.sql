WITH levels AS (
    SELECT produto, week_start, median(cents) AS level FROM product_prices GROUP BY ALL
)
SELECT
    a.produto AS produto_a,
    b.produto AS produto_b,
    count(*) AS n_weeks,
    if(min(a.level) = max(a.level) OR min(b.level) = max(b.level), NULL, corr(a.level, b.level))
        AS correlation
FROM levels a JOIN levels b ON a.week_start = b.week_start AND a.produto < b.produto
GROUP BY a.produto, b.produto
HAVING count(*) >= 12
