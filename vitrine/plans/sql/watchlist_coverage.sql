SELECT
    address, n_entries, coalesce(n_captures, 0) AS n_captures, last_fetched_at,
    coalesce(n_obs, 0) AS n_obs, last_id
FROM (SELECT split_part(url, '#', 1) AS address, count(*) AS n_entries FROM watchlist GROUP BY 1)
LEFT JOIN (
    SELECT
        split_part(url, '#', 1) AS address,
        count(*) AS n_captures,
        max(fetched_at) AS last_fetched_at
    FROM page_captures GROUP BY 1
) USING (address)
LEFT JOIN (
    SELECT split_part(link, '#', 1) AS address, count(*) AS n_obs, max(id) AS last_id
    FROM produtos GROUP BY 1
) USING (address)
