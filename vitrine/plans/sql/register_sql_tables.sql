WITH cells AS (
    SELECT 'produtos' AS table_name, *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM produtos)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'warehouse', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM refreshed_snapshot)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'segundo_warehouse', *
    FROM (SELECT [typeof(COLUMNS(*)), COLUMNS(*)::VARCHAR] FROM history)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    replace(lower(cell[1]), 'varchar', 'string') AS data_type,
    count(*) AS n_rows,
    count(*) - count(cell[2]) AS n_null,
    count(DISTINCT cell[2]) AS n_distinct
FROM cells
GROUP BY ALL
