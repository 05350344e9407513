SELECT
    produto,
    id AS stored_id,
    if(id IS NULL, 'insert', 'update') AS action,
    old.ultimo_valor AS old_valor,
    new.ultimo_valor AS new_valor,
    CASE sign(new_valor - old_valor) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'same' END
        AS direction
FROM snapshot_updates new
LEFT JOIN (
    SELECT * FROM stored_snapshot QUALIFY id = min(id) OVER (PARTITION BY produto)
) old USING (produto)
