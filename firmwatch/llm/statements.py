"""Brute-force DuckDB reference SQL that computes the expected results for some of the queries."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, CAST(list_dot_product(query.vector, other.vector) AS BIGINT) AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i : i + 2], ' '))) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = one
    JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = r"""
WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id, words, least(len(words), 13) AS width
    FROM worded
    WHERE doc_id IS NULL AND len(words) > 0
), item_windows AS (
    SELECT item_id, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM items
), document_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))) AS passage
    FROM worded, (SELECT DISTINCT width FROM items)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM document_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded WHERE doc_id IS NOT NULL) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
