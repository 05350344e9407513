SELECT
    id,
    old.produto,
    coalesce(new.ultimo_valor, old.ultimo_valor) AS ultimo_valor,
    coalesce(new.data_hora, old.data_hora) AS data_hora,
    old.min_valor,
    old.avg_valor,
    old.max_valor
FROM stored_snapshot old
LEFT JOIN snapshot_updates new ON new.produto = old.produto
