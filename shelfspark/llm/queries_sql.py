"""DuckDB reference queries for the two deduplication jobs, using all-pairs comparison.

They share no logic with the operators and are intended for tables of a few thousand rows.
"""

from string import ascii_lowercase, ascii_uppercase

# Connected components: maps each node to its lowest reachable id. links(a, b) must be symmetric.
_COMPONENT_ROOTS_CTE = """
reached(node, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT node, b FROM reached JOIN links ON other = a
),
roots AS (SELECT node, min(other) AS root FROM reached GROUP BY node)
"""

DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
neighbours AS (SELECT doc_id, len(words) AS n, unnest(words) a, unnest(words[2:]) b FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', a, b) AS shingle
    FROM neighbours WHERE b IS NOT NULL OR n = 1
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
sized AS MATERIALIZED (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY x.doc_id, y.doc_id, x.n, y.n
    HAVING 100 * count(*) >= 80 * (x.n + y.n - count(*))
),
{_COMPONENT_ROOTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(roots.root, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON roots.node = doc_id
"""

DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y
        ON x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.95
),
counts AS (SELECT a AS vec_id, count(*) AS n FROM links GROUP BY a),
{_COMPONENT_ROOTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(roots.root, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN counts USING (vec_id) LEFT JOIN roots ON roots.node = vec_id
"""
