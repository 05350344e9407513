SELECT
    capture_id,
    amount_cents / 100 AS claimed_price,
    count(cents) AS n_obs,
    count(*) FILTER (cents >= amount_cents) AS n_at_claim,
    min(price) AS low_price
FROM block_amounts
LEFT JOIN timed_prices ON link = url AND fetched_at::DATE - price_date BETWEEN 1 AND 30
WHERE token = 'antes'
GROUP BY capture_id, amount_cents
