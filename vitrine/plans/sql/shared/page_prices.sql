-- Every capture with the first whole and cents texts in its shop's classes.
WITH texts AS (
    SELECT
        capture_id,
        arg_min({'text': text, 'trimmed': trimmed}, position) FILTER (
            site = 'Feirazul' AND list_contains(classes, 'andes-money-amount__fraction')
            OR site = 'Lojavento' AND list_contains(classes, 'a-price-whole')
        ) AS whole,
        arg_min({'text': text, 'trimmed': trimmed}, position) FILTER (
            site = 'Feirazul' AND list_contains(classes, 'andes-money-amount__cents')
                AND list_contains(classes, 'andes-money-amount__cents--superscript-36')
            OR site = 'Lojavento' AND list_contains(classes, 'a-price-fraction')
        ) AS cents
    FROM page_tags
    JOIN (SELECT capture_id, site FROM visible_pages) USING (capture_id)
    GROUP BY capture_id
)
SELECT * EXCLUDE (markup), url AS link FROM visible_pages LEFT JOIN texts USING (capture_id)
