-- Every tag of every page in order, with its class tokens and the text that follows it.
SELECT
    capture_id,
    position,
    regexp_extract(piece, '^<[^>]*>') AS tag,
    regexp_extract_all(
        regexp_extract(tag, '\sclass\s*=\s*("[^"]*"|''[^'']*'')', 1), '[^\s"'']+'
    ) AS classes,
    piece[length(tag) + 1:] AS text,
    regexp_replace(text, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS trimmed
FROM (
    SELECT capture_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS position
    FROM (
        SELECT capture_id, regexp_extract_all(markup, '<[^>]*>[^<]*') AS pieces FROM visible_pages
    )
)
