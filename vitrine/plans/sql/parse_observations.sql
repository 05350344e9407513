SELECT
    id,
    observed_at,
    cents / 100 AS price,
    CASE WHEN stamped THEN
        hora || ' - ' || array_to_string(list_reverse(string_split(data, '-')), '/')
    END AS snapshot_label,
    CASE WHEN stamped THEN data || ' ' || hora END AS history_label
FROM parsed
