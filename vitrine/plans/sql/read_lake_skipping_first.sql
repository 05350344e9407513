SELECT site, link, data, hora, valor
FROM (SELECT * FROM lake_records WHERE lake = 'crawler' ORDER BY file_name, line_no OFFSET 1)
WHERE n_fields >= 5 AND link IS NOT NULL AND data IS NOT NULL AND hora IS NOT NULL
