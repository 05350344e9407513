-- Stated without a window: each row meets all rows of its link up to itself.
WITH used AS (SELECT id, link, cents FROM priced WHERE stamped)
SELECT
    this.id,
    this.link,
    count(*) AS n_obs,
    min(earlier.cents) / 100 AS min_valor,
    (2 * sum(earlier.cents) + count(*)) // (2 * count(*)) / 100 AS avg_valor,
    max(earlier.cents) / 100 AS max_valor
FROM used this
JOIN used earlier ON earlier.link = this.link AND earlier.id <= this.id
GROUP BY this.id, this.link
