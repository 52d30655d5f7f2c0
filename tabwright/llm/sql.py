"""Straightforward DuckDB SQL reference implementations of selected corpus queries."""

_LOWERCASE_CTE = """
folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS text
    FROM documents
)"""

EXACT_DUPLICATES_SQL = f"""
WITH {_LOWERCASE_CTE}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM folded WINDOW copies AS (PARTITION BY text)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE {_LOWERCASE_CTE},
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[start : start + 2], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM worded
),
entries AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT partner, origin FROM reachable JOIN links USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(origin) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""
