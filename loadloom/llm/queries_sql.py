"""DuckDB reference SQL for the overlap queries, comparing words and shingles as strings."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _tokenize_sql(table: str, key: str, pattern: str) -> str:
    return f"(SELECT {key}, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{pattern}') AS words FROM {table})"


def _ngrams_sql(width: int) -> str:
    """Build SQL for word n-grams. A non-empty list shorter than ``width`` yields one n-gram."""
    count = f"if(len(words) = 0, 0, greatest(len(words) - {width - 1}, 1))"
    return f"[array_to_string(words[i + 1 : i + {width}], ' ') FOR i IN range({count})]"


NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct({_ngrams_sql(3)}) AS shingles
    FROM {_tokenize_sql("documents", "doc_id", r"[^\x20\x09-\x0D]+")}),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sets s
"""

_INDEX_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_OVERLAP = f"""
WITH docs AS {_tokenize_sql("documents", "doc_id", _INDEX_WORD_PATTERN)},
phrases AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS width,
           unnest({_ngrams_sql(10)}) AS phrase
    FROM {_tokenize_sql("benchmark", "item_id", _INDEX_WORD_PATTERN)}),
places AS (
    SELECT doc_id, width, unnest(range(len(words))) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words))])
               AS phrase
    FROM docs, (SELECT DISTINCT width FROM phrases)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
          FROM places JOIN phrases USING (phrase, width))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
