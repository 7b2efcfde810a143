"""Brute-force reference implementations of the queries expressible in plain DuckDB SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item_id, width, place AS item_place,
           array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)),
text_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM item_windows)),
hits AS (SELECT * FROM text_windows JOIN item_windows USING (passage)),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS names
    FROM (SELECT *, unnest(range(place, place + width)) AS word FROM hits) GROUP BY doc_id),
runs AS (
    SELECT doc_id, count(*) + width - 1 AS n_matched
    FROM (SELECT *, place - item_place AS diagonal, place - row_number()
              OVER (PARTITION BY doc_id, item_id, place - item_place ORDER BY place) AS run
          FROM hits)
    GROUP BY doc_id, item_id, diagonal, run, width)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(names), 0) AS n_items,
       sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256,
       names IS NOT NULL AS contaminated, coalesce(longest, 0) AS longest_match
FROM texts LEFT JOIN covered USING (doc_id)
LEFT JOIN (SELECT doc_id, max(n_matched) AS longest FROM runs GROUP BY doc_id) USING (doc_id)"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_TOKENS} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, coalesce(n, 0) AS n_links
FROM (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n FROM links GROUP BY doc_id) USING (doc_id)"""
