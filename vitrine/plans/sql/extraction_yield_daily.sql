SELECT
    coalesce(site, 'unknown') AS site,
    fetched_at::DATE AS fetch_date,
    count(*) FILTER (outcome = 'no_html') AS n_no_html,
    count(*) FILTER (outcome = 'no_price') AS n_no_price,
    count(*) FILTER (outcome = 'bad_price') AS n_bad_price,
    count(*) FILTER (outcome = 'priced') AS n_priced,
    count(*) FILTER (outcome = 'priced') / count(*) AS priced_share
FROM (
    SELECT
        *,
        CASE
            WHEN coalesce(html, '') = '' THEN 'no_html'
            WHEN coalesce(whole.trimmed, '') = '' THEN 'no_price'
            WHEN NOT regexp_full_match(replace(whole.trimmed, '.', ''), '[0-9]{1,9}')
                THEN 'bad_price'
            ELSE 'priced'
        END AS outcome
    FROM page_prices
)
GROUP BY 1, 2
