SELECT
    capture_id,
    nullif(arg_min(trimmed, position) FILTER (list_contains(classes, 'titulo')), '') AS title,
    nullif(arg_min(trimmed, position) FILTER (list_has_all(classes, ['vendedor', 'nome'])), '')
        AS seller,
    nullif(arg_min(trimmed, position) FILTER (list_contains(classes, 'estoque')), '') AS stock
FROM page_captures LEFT JOIN page_tags USING (capture_id)
GROUP BY capture_id
