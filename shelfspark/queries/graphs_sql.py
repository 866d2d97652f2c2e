"""DuckDB reference queries for the ``graphs`` jobs with exact results, using default parameters."""

from shelfspark.queries.common_sql import FEEDS

_COAUTHORS = """
edges AS (SELECT DISTINCT a.aid AS node, b.aid AS other
    FROM work_authors a JOIN work_authors b USING (wid))"""

# Connected components of `edges`: propagate the minimum node ID one hop per iteration.
ROOTS = """
roots(node, root) USING KEY (node) AS (
    SELECT DISTINCT node, node FROM edges
    UNION ALL
    SELECT e.other, min(r.root) FROM roots r JOIN edges e ON e.node = r.node
    JOIN recurring.roots known ON known.node = e.other WHERE r.root < known.root GROUP BY e.other
)"""

COAUTHOR_PAIRS = """
WITH output AS (SELECT aid, list(wid) AS wids FROM work_authors GROUP BY aid),
pairs AS (
    SELECT a.aid AS aid_1, b.aid AS aid_2, count(DISTINCT wid) AS shared_works
    FROM work_authors a JOIN work_authors b USING (wid) WHERE a.aid < b.aid GROUP BY ALL
)
SELECT pairs.*, len(list_distinct(a.wids || b.wids)) AS either_works
FROM pairs JOIN output a ON a.aid = aid_1 JOIN output b ON b.aid = aid_2
"""

COAUTHOR_COMPONENTS = f"""
WITH RECURSIVE {_COAUTHORS}, {ROOTS}
SELECT node AS aid, root AS circle_aid, count(*) OVER (PARTITION BY root) AS circle_size FROM roots
"""

COAUTHOR_DISTANCE = f"""
WITH RECURSIVE {_COAUTHORS},
reached(aid, distance) USING KEY (aid) AS (
    SELECT DISTINCT aid, 0 FROM work_authors WHERE aid = 'BK1A'
    UNION ALL
    SELECT DISTINCT other, distance + 1 FROM reached JOIN edges ON node = aid
    WHERE other NOT IN (SELECT aid FROM recurring.reached)
)
SELECT aid, distance FROM reached
"""

RESOLVE_WORK_REDIRECTS = f"""
WITH RECURSIVE {FEEDS},
pointers AS (
    SELECT request_key AS node, wid AS target FROM work_documents WHERE wid NOT IN ('', request_key)
),
paths(request_key, node, behind) AS (
    SELECT request_key, request_key, []::TEXT[] FROM work_documents
    UNION ALL
    SELECT request_key, target, list_append(behind, node) FROM paths JOIN pointers USING (node)
    WHERE NOT list_contains(behind, node)
)
SELECT request_key, node AS final_wid, len(behind)::INT AS hops
FROM work_documents LEFT JOIN (FROM paths ANTI JOIN pointers USING (node)) USING (request_key)
"""

CLUSTER_WORKS_BY_ISBN = f"""
WITH RECURSIVE {FEEDS},
claims AS (
    FROM (SELECT isbn10, wid FROM editions UNION SELECT isbn10, wid FROM candidates)
    WHERE isbn10 <> '0000000000'
),
edges AS (SELECT DISTINCT a.wid AS node, b.wid AS other FROM claims a JOIN claims b USING (isbn10)),
{ROOTS}
SELECT node AS wid, root AS cluster_wid, count(*) OVER (PARTITION BY root) AS cluster_size
FROM roots QUALIFY cluster_size > 1
"""
