-- The lines of both lakes, split into fields. A line with an unclosed quote has none.
WITH lines AS (
    SELECT 'crawler' AS lake, * FROM crawler_lake UNION ALL SELECT 'browser', * FROM browser_lake
),
split AS (
    SELECT
        *,
        regexp_extract_all(raw_line || ',', '(?:"(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|),') AS raw
    FROM lines
),
unquoted AS (
    SELECT
        * EXCLUDE (raw),
        CASE WHEN array_to_string(raw, '') = raw_line || ',' THEN [
            CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)"(.*),$', 1), '""', '"')
                    || regexp_extract(field, '^"((?:[^"]|"")*)"(.*),$', 2)
                ELSE field[:length(field) - 1] END
            FOR field IN raw
        ] ELSE [] END AS fields
    FROM split
)
SELECT
    *,
    len(fields) AS n_fields,
    nullif(fields[1], '') AS site,
    nullif(fields[2], '') AS link,
    nullif(fields[3], '') AS data,
    nullif(fields[4], '') AS hora,
    nullif(fields[5], '') AS valor,
    len(string_split(data, '-')) = 3 AND len(string_split(hora, ':')) = 3 AS stamped,
    replace(valor, ',', '.') AS dotted,
    CASE WHEN regexp_full_match(valor, '[0-9]{1,3}([.][0-9]{3})+[.,][0-9]{2}')
        THEN replace(valor[:-4], '.', '') || '.' || valor[-2:] ELSE dotted END AS repaired
FROM unquoted
