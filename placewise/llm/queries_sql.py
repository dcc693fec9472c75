"""Brute-force DuckDB reference queries for the corpus jobs that have exact results."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS n FROM benchmark),
windows AS (
    SELECT item_id, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM items WHERE n > 0),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place,
           unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM docs, (SELECT DISTINCT n FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + n)) AS word
    FROM runs JOIN windows USING (run)),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents),
grams AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))
    ]) AS gram
    FROM docs WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM grams),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
reached(doc_id, peer) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, other FROM reached JOIN links ON peer = one)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(peer) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id) GROUP BY doc_id"""
