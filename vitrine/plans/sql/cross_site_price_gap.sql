SELECT
    own.id, own.produto, own.observed_at, own.price,
    rival.id AS rival_id,
    rival.price AS rival_price,
    own.cents - rival.cents AS gap_cents
FROM product_prices own
LEFT JOIN product_prices rival
    ON rival.site = 'Feirazul' AND rival.produto = own.produto
    AND rival.observed_at BETWEEN own.observed_at - INTERVAL 86400 SECOND AND own.observed_at
WHERE own.site = 'Lojavento'
QUALIFY row_number() OVER (PARTITION BY own.id ORDER BY rival.observed_at DESC, rival.id DESC) = 1
