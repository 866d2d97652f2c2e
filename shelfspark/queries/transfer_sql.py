"""DuckDB SQL equivalents of the ``transfer`` queries."""

from shelfspark.queries.common_sql import DECLARED_COLUMNS, DUMP, STORED_ROWS

PUBLISH_CATALOG = f"""
WITH {DECLARED_COLUMNS}, {STORED_ROWS}
SELECT table_name, column_name, count(fields) AS row_count,
    count(fields) - count(fields[place]) AS null_count,
    count(DISTINCT fields[place]) AS distinct_count
FROM declared LEFT JOIN stored_rows USING (table_name) GROUP BY table_name, column_name
"""

EXPORT_DUMP = rf"""
WITH {STORED_ROWS}
SELECT table_name,
    array_to_string([
        coalesce(
            field.replace('\', '\\').replace(chr(8), '\b').replace(chr(12), '\f')
                .replace(chr(10), '\n').replace(chr(13), '\r').replace(chr(9), '\t')
                .replace(chr(11), '\v'),
            '\N'
        ) FOR field IN fields
    ], chr(9)) AS line
FROM stored_rows
"""

DATABASE_ROUND_TRIP = f"WITH {STORED_ROWS} SELECT * FROM stored_rows"

READ_DUMP_ROWS = f"WITH {DUMP} SELECT * FROM dump_rows"

_RESTORE = f"""{DUMP},
checked AS (
    SELECT file_name, line_no, table_name, list(stored_value ORDER BY place) AS v,
        CASE WHEN bool_or(required AND value IS NULL) THEN 'null'
            WHEN count(problem) > 0 THEN 'limit' END AS defect
    FROM cells GROUP BY ALL
),
firsts AS (
    FROM checked WHERE defect IS NULL
    QUALIFY row_number() OVER (
            PARTITION BY table_name, v[1], if(table_name IN ('work_authors', 'bios'), v[2], '')
            ORDER BY file_name, line_no
        ) = 1
        AND (table_name <> 'bios' OR row_number() OVER (
            PARTITION BY table_name, v[1], v[4] ORDER BY file_name, line_no
        ) = 1)
),
aids AS (SELECT v[1] FROM firsts WHERE table_name = 'authors'),
wids AS (SELECT v[1] FROM firsts WHERE table_name = 'works'),
isbns AS (SELECT v[1] FROM firsts WHERE table_name = 'editions' AND v[2] IN (FROM wids)),
restored AS (
    FROM firsts WHERE CASE
        WHEN table_name IN ('authors', 'works') THEN true
        WHEN table_name = 'work_authors' THEN v[1] IN (FROM wids) AND v[2] IN (FROM aids)
        WHEN table_name = 'bios' THEN v[1] IN (FROM aids)
        WHEN table_name IN ('ratings', 'editions') THEN v[2] IN (FROM wids)
        ELSE v[1] IN (FROM isbns) END
)"""

RESTORE_DUMP = f"""
WITH {_RESTORE}
SELECT file_name, line_no, d.table_name,
    CASE WHEN c.v IS NULL THEN 'malformed' WHEN c.defect IS NOT NULL THEN c.defect
        WHEN f.v IS NULL THEN 'duplicate' WHEN r.v IS NULL THEN 'orphan' ELSE 'restored' END
        AS outcome
FROM dump_rows d LEFT JOIN checked c USING (file_name, line_no)
LEFT JOIN firsts f USING (file_name, line_no) LEFT JOIN restored r USING (file_name, line_no)
"""

MERGE_DUMP = f"""
WITH {_RESTORE}, {STORED_ROWS},
keyed AS (
    SELECT table_name, is_stored,
        CASE table_name WHEN 'work_authors' THEN v WHEN 'bios' THEN [v[1], v[4]]
            WHEN 'ratings' THEN [v[2]] ELSE [v[1]] END AS matched_by
    FROM (
        SELECT table_name, fields AS v, true AS is_stored FROM stored_rows
        UNION ALL SELECT table_name, v, false FROM restored
    )
)
SELECT table_name, count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS offered_rows,
    count(DISTINCT matched_by) - count(DISTINCT matched_by) FILTER (is_stored) AS added_rows
FROM table_names LEFT JOIN keyed USING (table_name) GROUP BY table_name
"""

DIFF_DUMP_WORKS = f"""
WITH {DUMP},
dumped AS (
    SELECT fields[1] AS wid, fields[2] AS dump_title, fields[3] AS dump_date FROM complete_rows
    WHERE table_name = 'works' AND wid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY wid ORDER BY file_name, line_no) = 1
)
SELECT wid,
    CASE WHEN dumped.wid IS NULL THEN 'only_stored' WHEN works.wid IS NULL THEN 'only_dump'
        WHEN title IS DISTINCT FROM dump_title OR first_publish_date IS DISTINCT FROM dump_date
        THEN 'changed' ELSE 'same' END AS change,
    dump_title, dump_date
FROM works FULL JOIN dumped USING (wid)
"""

AUDIT_DUMP_BLOCKS = rf"""
WITH {DUMP},
markers AS (
    SELECT *, lead(line_no) OVER in_file AS closes, lead(line) OVER in_file AS closer,
        [trim(name, ' ') FOR name IN string_split(regexp_extract(line, ' \((.*)\) ', 1), ',')]
            AS names
    FROM marked_lines WHERE marker IS NOT NULL
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
),
layouts AS (SELECT table_name, list(column_name ORDER BY place) AS ours FROM declared GROUP BY 1)
SELECT m.file_name, m.line_no, marker AS table_name,
    CASE WHEN ours IS NULL THEN 'unknown_table' WHEN names = ours THEN 'declared'
        WHEN list_sort(names) = list_sort(ours) THEN 'reordered' ELSE 'other_columns' END AS layout,
    CASE WHEN closer IS NULL THEN 'end_of_file' WHEN closer = '\.' THEN 'end_mark'
        ELSE 'next_header' END AS ending,
    count(d.line) AS row_count,
    count(*) FILTER (len(string_split(d.line, chr(9))) <> len(names)) AS ragged_rows
FROM markers m LEFT JOIN layouts ON layouts.table_name = marker
LEFT JOIN dump_lines d ON d.file_name = m.file_name AND d.line_no > m.line_no
    AND (closes IS NULL OR d.line_no < closes)
WHERE m.line <> '\.' GROUP BY 1, 2, 3, 4, 5
"""

LOOKUP_BY_KEY = f"""
WITH {STORED_ROWS},
wanted AS (SELECT wid FROM works WHERE wid = 'BK2W')
SELECT * FROM stored_rows WHERE CASE
    WHEN table_name IN ('works', 'work_authors') THEN fields[1] IN (FROM wanted)
    WHEN table_name IN ('ratings', 'editions') THEN fields[2] IN (FROM wanted)
    WHEN table_name IN ('authors', 'bios')
        THEN fields[1] IN (SELECT aid FROM work_authors JOIN wanted USING (wid))
    ELSE fields[1] IN (SELECT isbn10 FROM editions JOIN wanted USING (wid)) END
"""

IMPORT_DATABASE = f"""
WITH {DECLARED_COLUMNS}, {STORED_ROWS}
SELECT table_name, count(fields) FILTER (place = 1) AS row_count,
    count(fields) - count(fields[place]) AS null_count,
    coalesce(sum(length(fields[place])) FILTER (kind = 'text'), 0)::BIGINT AS char_count,
    max(try_cast(fields[place] AS BIGINT)) FILTER (column_name IN ('rid', 'bid')) AS last_id
FROM declared LEFT JOIN stored_rows USING (table_name) GROUP BY table_name
"""
