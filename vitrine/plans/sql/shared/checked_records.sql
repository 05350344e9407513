SELECT
    *,
    CASE
        WHEN n_fields <> 5 THEN 'bad_record'
        WHEN link IS NULL OR data IS NULL OR hora IS NULL THEN 'missing_key'
        WHEN NOT stamped THEN 'bad_stamp'
        WHEN NOT regexp_full_match(coalesce(dotted, ''), '[0-9]{1,9}([.][0-9]{1,2})?')
            THEN 'bad_price'
    END AS reason
FROM lake_records
WHERE raw_line NOT IN ('', 'site,link,data,hora,valor')
