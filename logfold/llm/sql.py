"""DuckDB reference implementations of the queries that can be expressed in SQL."""

EQUAL_DOCUMENTS = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normal
WINDOW equal AS (PARTITION BY content)
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM split WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id, a.size
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.doc_id, l.other_id, r.size FROM reached r JOIN links l ON r.other_id = l.doc_id
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles,
    coalesce(min(other_id), doc_id) AS component_id
FROM documents LEFT JOIN reached USING (doc_id)
GROUP BY doc_id
"""
