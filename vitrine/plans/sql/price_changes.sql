SELECT
    id, link, observed_at, price,
    was / 100 AS previous_price,
    date_diff('second', was_at, observed_at) AS seconds_since,
    100 * (cents - was) / was AS change_pct
FROM timed_prices
WHERE cents <> was
