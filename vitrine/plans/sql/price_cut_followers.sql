WITH cuts AS (
    SELECT id, produto, site, observed_at
    FROM product_prices WHERE site IN ('Feirazul', 'Lojavento') AND 100 * cents <= 95 * was
),
lags AS (
    SELECT
        cut.id, cut.produto, cut.site,
        min(date_diff('second', cut.observed_at, other.observed_at)) AS lag
    FROM cuts cut
    LEFT JOIN cuts other ON other.produto = cut.produto AND other.site <> cut.site
        AND date_diff('second', cut.observed_at, other.observed_at) BETWEEN 1 AND 172800
    GROUP BY ALL
)
SELECT produto, site, count(*) AS n_cuts, count(lag) AS n_followed, avg(lag) AS mean_lag_seconds
FROM lags
GROUP BY produto, site
