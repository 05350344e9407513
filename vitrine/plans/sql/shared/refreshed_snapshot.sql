SELECT
    id,
    old.produto,
    coalesce(new.ultimo_valor, old.ultimo_valor) AS ultimo_valor,
    coalesce(new.data_hora, old.data_hora) AS data_hora,
    coalesce(if(is_first, new.min_valor, NULL), old.min_valor) AS min_valor,
    coalesce(if(is_first, new.avg_valor, NULL), old.avg_valor) AS avg_valor,
    coalesce(if(is_first, new.max_valor, NULL), old.max_valor) AS max_valor
FROM (SELECT *, id = min(id) OVER (PARTITION BY produto) AS is_first FROM stored_snapshot) old
LEFT JOIN snapshot_updates new ON new.produto = old.produto
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM stored_snapshot) + row_number() OVER (ORDER BY first_id),
    * EXCLUDE (first_id, last_id)
FROM snapshot_updates ANTI JOIN stored_snapshot USING (produto)
