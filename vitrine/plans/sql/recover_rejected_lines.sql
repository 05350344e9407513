WITH loaded AS (
    SELECT id, link, data, hora FROM produtos
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM produtos) + row_number() OVER (), link, data, hora
    FROM crawler_firsts ANTI JOIN produtos USING (link, data, hora)
),
cut AS (
    SELECT
        file_name,
        line_no,
        string_split(
            raw_line[1] || replace(raw_line[2:], 'Feirazul,http', '"Feirazul,http'), '"'
        ) AS pieces
    FROM checked_records
    WHERE lake = 'crawler' AND reason IS NOT NULL AND NOT contains(raw_line, '"')
),
split AS (
    SELECT
        file_name,
        line_no,
        generate_subscripts(pieces, 1)::INTEGER AS piece_no,
        string_split(unnest(pieces), ',') AS fields
    FROM cut
),
recovered AS (
    SELECT
        file_name,
        line_no,
        piece_no,
        nullif(fields[1], '') AS site,
        array_to_string(fields[2:-4], ',') AS link,
        regexp_replace(fields[-3], '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1') AS data,
        fields[-2] AS hora,
        fields[-1] AS valor
    FROM split
    WHERE len(fields) >= 5 AND link <> '' AND regexp_full_match(valor, '[0-9]{1,9}([.][0-9]{1,2})?')
        AND regexp_full_match(data || ' ' || hora, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
        AND data NOT LIKE '0000%'
        AND try_strptime(data || ' ' || hora, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
firsts AS (
    SELECT * FROM recovered ANTI JOIN loaded USING (link, data, hora)
    QUALIFY row_number() OVER (PARTITION BY link, data, hora ORDER BY file_name, line_no, piece_no) = 1
),
numbered AS (
    SELECT
        file_name,
        line_no,
        piece_no,
        (SELECT coalesce(max(id), 0) FROM loaded) + row_number() OVER (ORDER BY data, hora, link) AS id
    FROM firsts
)
SELECT file_name, line_no, piece_no, id, site, link, data, hora, valor
FROM recovered LEFT JOIN numbered USING (file_name, line_no, piece_no)
