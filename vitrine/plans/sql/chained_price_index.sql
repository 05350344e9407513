WITH factors AS (
    SELECT
        produto,
        week_start,
        count(*) FILTER (cents / was BETWEEN 0.5 AND 2) AS n_matched,
        coalesce(exp(avg(ln(cents / was)) FILTER (cents / was BETWEEN 0.5 AND 2)), 1) AS week_factor
    FROM weekly_closes JOIN link_products USING (link)
    GROUP BY produto, week_start
)
SELECT *, 100 * product(week_factor) OVER (PARTITION BY produto ORDER BY week_start) AS price_index
FROM factors
