"""DuckDB reference queries for ``integrity``."""

from shelfspark.queries.common_sql import (
    DECLARED_COLUMNS,
    DUMP,
    LINKS,
    STORED_ROWS,
    normalize_text,
)
from shelfspark.queries.graphs_sql import RESOLVE_WORK_REDIRECTS, ROOTS

CHECK_UNIQUE = f"""
WITH {DUMP},
keyed(table_name, rule, parts) AS (
    SELECT table_name, 'primary_key', fields[:if(table_name IN ('work_authors', 'bios'), 2, 1)]
    FROM complete_rows
    UNION ALL SELECT table_name, 'aid_source', [fields[1], fields[4]]
    FROM complete_rows WHERE table_name = 'bios'
)
SELECT table_name, rule, array_to_string(parts, '|') AS row_key, count(*) AS copies
FROM keyed WHERE list_count(parts) = len(parts) GROUP BY table_name, rule, parts HAVING copies > 1
"""

CHECK_NOT_NULL = f"""
WITH {DUMP}
SELECT file_name, line_no, table_name, column_name FROM cells WHERE required AND value IS NULL
"""

CHECK_VALUE_LIMITS = f"""
WITH {DUMP}
SELECT file_name, line_no, table_name, column_name, problem FROM cells WHERE problem IS NOT NULL
"""

ALL_NULL_RATINGS = f"""
WITH {DUMP}
SELECT file_name, line_no, fields[2] AS wid, NULL::DECIMAL(3, 2) AS avg_rating
FROM complete_rows WHERE table_name = 'ratings' AND list_count(fields) = 0
"""

CHECK_FOREIGN_KEYS = """
WITH wanted(table_name, row_key, parent_table, missing_key) AS (
    SELECT 'work_authors', wid || '|' || aid, 'works', wid FROM work_authors
    UNION ALL SELECT 'work_authors', wid || '|' || aid, 'authors', aid FROM work_authors
    UNION ALL SELECT 'bios', aid || '|' || bid, 'authors', aid FROM bios
    UNION ALL SELECT 'ratings', rid::TEXT, 'works', wid FROM ratings
    UNION ALL SELECT 'editions', isbn10, 'works', wid FROM editions
    UNION ALL SELECT 'digital_editions', isbn10, 'editions', isbn10 FROM digital_editions
    UNION ALL SELECT 'physical_editions', isbn10, 'editions', isbn10 FROM physical_editions
),
present(parent_table, missing_key) AS (
    SELECT 'works', wid FROM works
    UNION ALL SELECT 'authors', aid FROM authors
    UNION ALL SELECT 'editions', isbn10 FROM editions
)
SELECT * FROM wanted ANTI JOIN present USING (parent_table, missing_key)
"""

_PARENT_JOINS = {
    "authors": "",
    "works": "",
    "work_authors": "JOIN works USING (wid) JOIN authors USING (aid)",
    "bios": "JOIN authors USING (aid)",
    "ratings": "JOIN works USING (wid)",
    "editions": "JOIN works USING (wid)",
    "digital_editions": "JOIN editions USING (isbn10) JOIN works USING (wid)",
    "physical_editions": "JOIN editions USING (isbn10) JOIN works USING (wid)",
}
REPAIR_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before,
        count(*) AS rows_after FROM {name} {joins}"""
    for name, joins in _PARENT_JOINS.items()
)

VALIDATE_ISBN10 = """
SELECT isbn10, wid, regexp_full_match(isbn10, '[0-9]{9}[0-9X]') AS valid FROM editions
"""

AUDIT_ISBN_CHECK_DIGITS = f"""
SELECT isbn10, wid,
    replace((list_sum([(ascii(isbn10[i]) - 48) * i FOR i IN range(1, 10)]) % 11)::TEXT, '10', 'X')
        AS expected
FROM ({VALIDATE_ISBN10}) WHERE valid AND expected <> isbn10[10]
"""

CHECK_ONE_RATING = """
SELECT wid, count(rid) AS rating_rows,
    count(DISTINCT [cnt::TEXT, avg_rating::TEXT]) FILTER (rid IS NOT NULL) AS distinct_values,
    max(rid) AS latest_rid
FROM works LEFT JOIN ratings USING (wid) GROUP BY wid HAVING rating_rows <> 1
"""

DUPLICATE_WORKS = f"""
SELECT aid, wid, {normalize_text("title")} AS plain_title,
    count(*) OVER twins AS group_size, min(wid) OVER twins AS keep_wid
FROM {LINKS} JOIN works USING (wid)
WINDOW twins AS (PARTITION BY aid, plain_title) QUALIFY group_size > 1
"""

SUSPECT_BIOS = """
SELECT aid, contains(lower(b_text), lower(name)) AS names_author,
    count(*) OVER (PARTITION BY b_text) - 1 AS shared_with
FROM bios JOIN authors USING (aid) WHERE source = 'Wikipedia' AND b_text <> ''
QUALIFY NOT names_author OR shared_with > 0
"""

AUDIT_STORED_TABLES = f"""
WITH {DECLARED_COLUMNS}, {STORED_ROWS},
keys(table_name, column_names, places) AS (
    SELECT table_name, column_name, [1] FROM declared
    WHERE place = 1 AND table_name NOT IN ('work_authors', 'bios')
    UNION ALL VALUES ('work_authors', 'wid|aid', [1, 2]), ('bios', 'aid|bid', [1, 2]),
        ('bios', 'aid|source', [1, 4])
),
copies AS (
    SELECT table_name, column_names, list_select(fields, places) AS key, count(fields) AS n
    FROM keys LEFT JOIN stored_rows USING (table_name) GROUP BY ALL
),
cells AS (
    SELECT *, length(rtrim(fields[place], ' ')) AS width
    FROM declared LEFT JOIN stored_rows USING (table_name)
)
SELECT table_name, 'unique' AS rule, column_names, sum(n)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (n > 1 AND list_count(key) = len(key)), 0)::BIGINT AS bad_rows,
    max(n) FILTER (list_count(key) = len(key)) AS largest
FROM copies GROUP BY ALL
UNION ALL SELECT table_name, 'not_null', column_name, count(fields), count(fields) - count(width),
    NULL FROM cells WHERE required GROUP BY ALL
UNION ALL SELECT table_name, 'length', column_name, count(fields),
    count(*) FILTER (width > max_length), max(width) FROM cells WHERE max_length > 0 GROUP BY ALL
"""

MERGE_DUPLICATE_WORKS = f"""
WITH RECURSIVE ends AS (
    SELECT wid, if(request_key IS NULL, wid, final_wid) AS final_wid,
        request_key IS NOT NULL AND hops IS DISTINCT FROM 0 AS points
    FROM works LEFT JOIN ({RESOLVE_WORK_REDIRECTS}) ON request_key = wid
),
twins AS ({DUPLICATE_WORKS}),
edges(node, other) AS (
    FROM (
        SELECT wid, wid FROM works
        UNION SELECT a.wid, b.wid FROM ends a JOIN ends b USING (final_wid)
        UNION SELECT a.wid, b.wid FROM twins a JOIN twins b USING (aid, plain_title)
    )
),
{ROOTS}
SELECT wid, first_value(wid) OVER (PARTITION BY root ORDER BY points, wid) AS keep_wid,
    count(*) OVER (PARTITION BY root) AS group_size,
    if(wid = keep_wid, coalesce(links, 0), 0) AS link_count,
    if(wid = keep_wid, coalesce(rated, 0), 0) AS rating_count,
    if(wid = keep_wid, coalesce(isbns, 0), 0) AS isbn_count
FROM ends JOIN roots ON node = wid
LEFT JOIN (
    SELECT root, count(DISTINCT aid) AS links FROM work_authors JOIN roots ON node = wid GROUP BY 1
) USING (root)
LEFT JOIN (SELECT root, count(*) AS rated FROM ratings JOIN roots ON node = wid GROUP BY 1)
    USING (root)
LEFT JOIN (SELECT root, count(*) AS isbns FROM editions JOIN roots ON node = wid GROUP BY 1)
    USING (root)
"""
