SELECT *
FROM (
    SELECT
        id,
        coalesce(site, '') = '' AS no_site,
        replace(link, ' ', '') = '' AS blank_link,
        cents IS NULL AS bad_price,
        coalesce(cents = 0, false) AS zero_price,
        NOT stamped AS bad_stamp,
        stamped AND observed_at IS NULL AS unreal_time,
        id > min(id) OVER (PARTITION BY link, data, hora) AS repeated_key
    FROM parsed
)
WHERE no_site OR blank_link OR bad_price OR zero_price OR bad_stamp OR unreal_time OR repeated_key
