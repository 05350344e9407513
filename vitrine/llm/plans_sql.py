"""DuckDB reference queries for the plans of the same names. Not intended to run at scale."""

_LOWERED = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = _LOWERED.format("coalesce(text, '')")

URL_VERDICTS = rf"""
WITH addresses AS (
    SELECT page_id,
        {_LOWERED.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites(verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), judged AS (
    SELECT page_id, host, path, site || prefix AS rule, verdict,
        CASE
            WHEN site IS NOT NULL OR path = '' THEN NULL
            WHEN contains(host, 'casino') THEN '*casino*/**'
            WHEN contains(host, 'poker') THEN '*poker*/**'
            WHEN contains(host, 'porn') THEN '*porn*/**'
            WHEN ends_with(host, '.xxx') THEN '*.xxx/**'
            WHEN ends_with(path, '/wp-login.php') THEN '**/wp-login.php'
            WHEN ends_with(path, '/login') THEN '**/login'
        END AS pattern
    FROM addresses
    LEFT JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, rule,
    coalesce(verdict, CASE WHEN pattern IS NULL THEN 'allow' ELSE 'block' END) AS verdict, pattern
FROM judged
"""

_ALPHANUMERIC_WORDS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), windows AS (
    SELECT item_id::VARCHAR AS item, width,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
        unnest([words[i + 1 : i + width] FOR i IN range(len(words) - width + 1)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON len(words) >= width
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM phrases JOIN windows USING (phrase)
), found AS (
    SELECT doc_id, list(DISTINCT word) AS hit, list_sort(list_distinct(list(item))) AS ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(len(hit), 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hit IS NOT NULL AS contaminated,
    coalesce(len([w FOR w IN hit IF NOT list_contains(hit, w - 1)]), 0) AS n_spans
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i + 1 : i + 5] FOR i IN range(greatest(len(words) - 4, 1))]) AS shingle
    FROM docs WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY a, b
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
