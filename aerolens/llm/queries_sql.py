"""DuckDB SQL equivalents of selected queries in :mod:`aerolens.llm.queries`."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"
_BARE_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_SPACED_WORDS} AS w FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', w[i], w[i + 1]) FOR i IN range(1, greatest(len(w), 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS MATERIALIZED (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
           GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reach AS (SELECT doc_id, doc_id AS reached FROM documents
          UNION
          SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = f"""
WITH words AS MATERIALIZED (SELECT doc_id, {_BARE_WORDS} AS w FROM documents),
items AS MATERIALIZED (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_BARE_WORDS} AS w, least(len(w), 10) AS size FROM benchmark
    WHERE len(w) > 0),
wanted AS (SELECT item, unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS phrase FROM items),
present AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS start,
           unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS phrase
    FROM words, (SELECT DISTINCT size FROM items)),
hits AS (SELECT doc_id, item, unnest(range(start, start + size)) AS place FROM present JOIN wanted USING (phrase))
SELECT doc_id, len(w) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""
