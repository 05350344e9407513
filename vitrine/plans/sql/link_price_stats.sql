SELECT
    link,
    count(*) AS n_obs,
    min(cents) / 100 AS min_valor,
    (2 * sum(cents) + count(*)) // (2 * count(*)) / 100 AS avg_valor,
    max(cents) / 100 AS max_valor,
    arg_max(cents, id) / 100 AS ultimo_valor
FROM priced
GROUP BY link
