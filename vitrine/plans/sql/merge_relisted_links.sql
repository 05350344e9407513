WITH RECURSIVE hops AS (
    SELECT split_part(from_url, '#', 1) AS a, split_part(to_url, '#', 1) AS b
    FROM redirect_hops WHERE to_url IS NOT NULL
),
ties AS (SELECT a, b FROM hops UNION SELECT b, a FROM hops),
reached(link, address) AS (
    SELECT DISTINCT link, split_part(link, '#', 1) FROM priced
    UNION
    SELECT link, b FROM reached JOIN ties ON a = address
),
listings AS (SELECT link, min(address) AS listing FROM reached GROUP BY link)
SELECT *
FROM listings
JOIN (
    SELECT
        listing,
        count(DISTINCT link) AS n_links,
        count(*) AS n_obs,
        min(cents) / 100 AS min_valor,
        (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_valor,
        max(cents) / 100 AS max_valor
    FROM priced JOIN listings USING (link)
    GROUP BY listing
) USING (listing)
