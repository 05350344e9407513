SELECT site, link, data, hora, dotted AS valor
FROM lake_records
WHERE lake = 'crawler' AND n_fields = 5 AND link IS NOT NULL AND stamped
    AND regexp_full_match(dotted, '[0-9]{1,9}([.][0-9]{1,2})?')
QUALIFY row_number() OVER (PARTITION BY link, data, hora ORDER BY file_name, line_no) = 1
