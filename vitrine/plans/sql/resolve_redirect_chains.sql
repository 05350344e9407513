WITH RECURSIVE targets AS (
    SELECT from_url, first(to_url ORDER BY seen_at DESC, to_url) AS to_url
    FROM redirect_hops WHERE to_url IS NOT NULL GROUP BY from_url
),
ended(from_url, final_url, n_hops) AS (
    SELECT from_url, to_url, 1::BIGINT
    FROM targets WHERE to_url NOT IN (SELECT from_url FROM targets)
    UNION ALL
    SELECT targets.from_url, final_url, n_hops + 1
    FROM targets JOIN ended ON targets.to_url = ended.from_url
)
SELECT from_url, final_url, n_hops, final_url IS NULL AS loops
FROM targets LEFT JOIN ended USING (from_url)
