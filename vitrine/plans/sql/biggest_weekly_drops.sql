SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY cents / was, link)::INTEGER AS place,
    link,
    was / 100 AS previous_close,
    cents / 100 AS close_price,
    100 * (was - cents) / was AS drop_pct
FROM weekly_closes
WHERE cents < was AND 2 * cents >= was
QUALIFY place <= 20
