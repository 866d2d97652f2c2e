"""DuckDB SQL expressions and CTEs shared by the reference queries."""


def fits_length(text: str, max_length: int) -> str:
    return f"coalesce(length(rtrim({text}, ' ')) <= {max_length}, true)"


def extract_key_id(key: str) -> str:
    return f"string_split({key}, '/')[-1]"


def extract_year(text: str) -> str:
    return f"try_cast(regexp_extract({text}, '(?:^|[^0-9])([0-9]{{4}})(?:[^0-9]|$)', 1) AS INT)"


def normalize_text(text: str) -> str:
    return f"regexp_replace(trim(lower({text}), ' '), ' +', ' ', 'g')"


def is_json_object(text: str) -> str:
    return f"coalesce(CASE WHEN json_valid({text}) THEN json_type({text}) = 'OBJECT' END, false)"


def extract_rating_values(json: str, count_path: str, average_path: str) -> str:
    """Return SQL that derives the cnt, avg_rating and fit columns from two JSON paths."""
    votes = f"({json} ->> '{count_path}')"
    average = f"({json} ->> '{average_path}')"
    rounded = f"try_cast({average} AS DECIMAL(18, 2))"
    return f"""
        CASE WHEN json_exists({json}, '{count_path}') THEN try_cast({votes} AS INT) ELSE 0 END AS cnt,
        CASE WHEN abs({rounded}) < 10 THEN {rounded} END::DECIMAL(3, 2) AS avg_rating,
        {json} IS NOT NULL
            AND ({votes} IS NULL OR try_cast({votes} AS INT) IS NOT NULL)
            AND ({average} IS NULL OR coalesce(abs({rounded}) < 10, false)) AS fit"""


LINKS = "(SELECT DISTINCT * FROM work_authors)"

CURRENT_RATINGS = """
current_ratings AS (
    SELECT * FROM ratings QUALIFY row_number() OVER (PARTITION BY wid ORDER BY rid DESC) = 1
)"""

EDITION_TYPES = """
edition_types AS (
    SELECT *,
        ['None', 'Digital', 'Physical', 'Both'][1 + digital::INT + 2 * physical::INT]
            AS edition_type
    FROM (
        SELECT *, isbn10 IN (SELECT isbn10 FROM digital_editions) AS digital,
            isbn10 IN (SELECT isbn10 FROM physical_editions) AS physical
        FROM editions
    )
)"""

_OUTER_WHITE_SPACE = r"^[\t-\r\x1c-\x1f\x85\p{Z}]+|[\t-\r\x1c-\x1f\x85\p{Z}]+$"

# Valid responses per feed, parsed into typed columns; `is_document` flags the first per request.
FEEDS = f"""
good AS (
    SELECT *, fetch_seq = min(fetch_seq) OVER (PARTITION BY feed, request_key) AS is_document
    FROM (SELECT DISTINCT * FROM responses)
    WHERE status = 200
        AND CASE WHEN {is_json_object("body")} THEN len(json_keys(body)) > 0 END
),
work_bodies AS (
    SELECT request_key, fetch_seq, fetched_at, is_document,
        coalesce({extract_key_id("body ->> 'key'")}, '') AS wid,
        body ->> 'title' AS title,
        body ->> 'first_publish_date' AS first_publish_date,
        [{extract_key_id("credit ->> '$.author.key'")} FOR credit IN json_extract(body, '$.authors[*]')]
            AS aids
    FROM good WHERE feed = 'works'
),
work_documents AS (SELECT * FROM work_bodies WHERE is_document),
author_documents AS (
    SELECT request_key AS aid, body ->> 'name' AS name,
        CASE WHEN json_type(body, '$.bio') = 'VARCHAR' THEN body ->> '$.bio'
            WHEN json_type(body, '$.bio.value') = 'VARCHAR' THEN body ->> '$.bio.value' END AS bio
    FROM good WHERE feed = 'authors' AND is_document
),
rating_bodies AS (
    SELECT request_key AS wid, fetch_seq, fetched_at, is_document,
        {extract_rating_values("summary", "$.count", "$.average")}
    FROM (SELECT *, body ->> 'summary' AS summary FROM good WHERE feed = 'ratings')
),
rating_documents AS (SELECT * FROM rating_bodies WHERE is_document),
polls AS (SELECT * FROM rating_bodies WHERE fit),
latest_polls AS (
    SELECT * FROM polls
    QUALIFY row_number() OVER (PARTITION BY wid ORDER BY fetched_at DESC, fetch_seq DESC) = 1
),
entries AS (
    SELECT request_key AS wid, fetch_seq, is_document,
        unnest(listed) AS entry, generate_subscripts(listed, 1)::INT - 1 AS entry_pos
    FROM (SELECT *, json_extract(body, '$.entries[*]') AS listed FROM good WHERE feed = 'editions')
),
elements AS (
    SELECT wid, fetch_seq, is_document, entry_pos,
        generate_subscripts(listed, 1)::INT - 1 AS isbn_pos, unnest(listed) AS raw_isbn,
        entry ->> 'publish_date' AS publish_date, entry ->> 'physical_format' AS physical_format
    FROM (SELECT *, json_extract_string(entry, '$.isbn_10[*]') AS listed FROM entries)
),
all_candidates AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_isbn, '[0-9]{{9}}[0-9Xx]') THEN upper(raw_isbn) END
            AS isbn10,
        CASE WHEN regexp_matches(lower(physical_format), 'audio|digital|ebook|electronic')
            THEN 'digital' WHEN physical_format <> '' THEN 'physical' END AS kind
    FROM elements
),
candidates AS (SELECT * FROM all_candidates WHERE is_document),
hits AS (
    SELECT request_key AS name, body ->> '$.query.search[0].title' AS page_title
    FROM good WHERE feed = 'search' AND is_document
),
first_pages AS (
    SELECT request_key AS page_title,
        regexp_replace(
            json_extract(body, '$.query.pages.*')[1] ->> 'extract', '{_OUTER_WHITE_SPACE}', '', 'g'
        ) AS "extract"
    FROM good WHERE feed = 'extracts' AND is_document
),
encyclopedia AS (
    SELECT name, page_title, "extract" AS b_text
    FROM hits JOIN first_pages USING (page_title) WHERE name <> '' AND "extract" <> ''
)"""

LOAD = f"""{FEEDS},
listed AS (
    SELECT wid AS listed_wid, min(list_pos) AS list_pos FROM load_list
    WHERE wid IS NOT NULL GROUP BY wid
),
credits AS (
    SELECT listed_wid, list_pos, wid,
        generate_subscripts(aids, 1)::INT - 1 AS credit_pos, unnest(aids) AS aid
    FROM listed JOIN work_documents ON request_key = listed_wid
),
verdicts AS (
    SELECT listed_wid, list_pos, wid, title, first_publish_date,
        CASE WHEN wid IS NULL THEN 'no_document'
            WHEN title IS NULL OR NOT {fits_length("wid", 20)} OR NOT {fits_length("title", 255)}
                OR NOT {fits_length("first_publish_date", 50)} THEN 'bad_work'
            WHEN listed_wid IN (
                SELECT listed_wid FROM credits c LEFT JOIN author_documents a ON a.aid = c.aid
                WHERE c.aid IS NULL OR a.aid IS NOT NULL
                    AND (name IS NULL OR NOT {fits_length("name", 255)} OR NOT {fits_length("a.aid", 20)})
            ) THEN 'bad_author'
            WHEN wid IN (SELECT wid FROM rating_documents WHERE NOT fit) THEN 'bad_rating'
            WHEN wid IN (
                SELECT wid FROM candidates WHERE isbn10 IS NOT NULL
                    AND NOT ({fits_length("publish_date", 50)} AND {fits_length("physical_format", 30)})
            ) THEN 'bad_edition'
            ELSE 'accepted' END AS outcome
    FROM listed LEFT JOIN work_documents ON request_key = listed_wid
),
accepted AS (SELECT * FROM verdicts WHERE outcome = 'accepted'),
accepted_credits AS (
    SELECT * FROM credits SEMI JOIN accepted USING (listed_wid) JOIN author_documents USING (aid)
),
offered_works AS (
    SELECT wid[:20] AS wid, title[:255] AS title, first_publish_date[:50] AS first_publish_date
    FROM accepted QUALIFY row_number() OVER (PARTITION BY wid[:20] ORDER BY list_pos) = 1
),
offered_ratings AS (
    SELECT row_number() OVER (ORDER BY list_pos) AS place, wid[:20] AS wid, cnt, avg_rating
    FROM accepted JOIN rating_documents USING (wid)
),
isbn_offers AS (SELECT * FROM accepted JOIN candidates USING (wid) WHERE isbn10 IS NOT NULL),
offered_editions AS (
    SELECT isbn10, wid[:20] AS wid, publish_date[:50] AS publish_date, listed_wid FROM isbn_offers
    QUALIFY row_number() OVER (PARTITION BY isbn10 ORDER BY list_pos, entry_pos) = 1
)"""

# All stored rows, with their values cast to text.
STORED_ROWS = """
stored_rows(table_name, fields) AS (
    SELECT 'authors', [aid, name] FROM authors
    UNION ALL SELECT 'works', [wid, title, first_publish_date] FROM works
    UNION ALL SELECT 'work_authors', [wid, aid] FROM work_authors
    UNION ALL SELECT 'bios', [aid, bid::TEXT, b_text, source] FROM bios
    UNION ALL SELECT 'ratings', [rid::TEXT, wid, cnt::TEXT, avg_rating::TEXT] FROM ratings
    UNION ALL SELECT 'editions', [isbn10, wid, publish_date] FROM editions
    UNION ALL SELECT 'digital_editions', [isbn10, form] FROM digital_editions
    UNION ALL SELECT 'physical_editions', [isbn10, type] FROM physical_editions
)"""

DECLARED_COLUMNS = """
declared(table_name, place, column_name, kind, max_length, required) AS (
    VALUES ('authors', 1, 'aid', 'text', 20, true), ('authors', 2, 'name', 'text', 255, true),
        ('works', 1, 'wid', 'text', 20, true), ('works', 2, 'title', 'text', 255, true),
        ('works', 3, 'first_publish_date', 'text', 50, false),
        ('work_authors', 1, 'wid', 'text', 20, true), ('work_authors', 2, 'aid', 'text', 20, true),
        ('bios', 1, 'aid', 'text', 20, true), ('bios', 2, 'bid', 'bigint', NULL, true),
        ('bios', 3, 'b_text', 'text', NULL, false), ('bios', 4, 'source', 'text', 10, true),
        ('ratings', 1, 'rid', 'bigint', NULL, true), ('ratings', 2, 'wid', 'text', 20, true),
        ('ratings', 3, 'cnt', 'int', NULL, false),
        ('ratings', 4, 'avg_rating', 'decimal', NULL, false),
        ('editions', 1, 'isbn10', 'text', 10, true), ('editions', 2, 'wid', 'text', 20, true),
        ('editions', 3, 'publish_date', 'text', 50, false),
        ('digital_editions', 1, 'isbn10', 'text', 10, true),
        ('digital_editions', 2, 'form', 'text', 30, false),
        ('physical_editions', 1, 'isbn10', 'text', 10, true),
        ('physical_editions', 2, 'type', 'text', 30, false)
),
table_names AS (SELECT DISTINCT table_name FROM declared)"""

DUMP = DECLARED_COLUMNS + r""",
marked_lines AS (
    SELECT *, CASE WHEN line = '\.' THEN 'end mark' ELSE
        nullif(regexp_extract(line, '^COPY public\.(\S+) \(.*\) FROM stdin;$', 1), '') END AS marker
    FROM dump_lines
),
dump_rows AS (
    SELECT file_name, line_no, table_name,
        [
            CASE WHEN field <> '\N' THEN array_to_string([
                CASE WHEN length(token) = 1 THEN token ELSE translate(
                    token[2], 'bfnrtv', concat(chr(8), chr(12), chr(10), chr(13), chr(9), chr(11))
                ) END
                FOR token IN regexp_extract_all(field, '(?s)\\.|.')
            ], '') END
            FOR field IN string_split(line, chr(9))
        ] AS fields
    FROM (
        SELECT *, last_value(marker IGNORE NULLS) OVER (PARTITION BY file_name ORDER BY line_no)
            AS table_name
        FROM marked_lines
    ) SEMI JOIN table_names USING (table_name)
    WHERE marker IS NULL
),
complete_rows AS (
    SELECT * FROM dump_rows r
    WHERE len(fields) = (SELECT count(*) FROM declared d WHERE d.table_name = r.table_name)
),
cells AS (
    SELECT file_name, line_no, table_name, place, column_name, required, fields[place] AS value,
        CASE kind WHEN 'bigint' THEN try_cast(value AS BIGINT)::TEXT
            WHEN 'int' THEN try_cast(value AS INT)::TEXT
            WHEN 'decimal' THEN try_cast(try_cast(value AS DECIMAL(18, 2)) AS DECIMAL(3, 2))::TEXT
            ELSE coalesce(value[:max_length], value) END AS stored_value,
        CASE WHEN kind = 'text' THEN
                CASE WHEN length(rtrim(value, ' ')) > max_length THEN 'too_long' END
            WHEN NOT regexp_full_match(
                value, '[+-]?[0-9]+' || CASE kind WHEN 'decimal' THEN '(\.[0-9]+)?' ELSE '' END
            ) THEN 'not_a_number'
            WHEN value IS NOT NULL AND stored_value IS NULL THEN 'out_of_range' END AS problem
    FROM complete_rows JOIN declared USING (table_name)
)"""

CASCADE = """
requests AS (SELECT * FROM catalog_edits WHERE op = 'delete' AND row_key IS NOT NULL),
gone_works AS (
    SELECT wid FROM works WHERE wid IN (SELECT row_key FROM requests WHERE table_name = 'works')
),
gone_authors AS (
    SELECT aid FROM authors WHERE aid IN (SELECT row_key FROM requests WHERE table_name = 'authors')
),
gone_editions AS (
    SELECT isbn10, isbn10 IN (SELECT row_key FROM requests WHERE table_name = 'editions') AS direct
    FROM editions WHERE direct OR wid IN (FROM gone_works)
),
removed(table_name, row_key, direct) AS (
    SELECT 'works', wid, true FROM gone_works
    UNION ALL SELECT 'authors', aid, true FROM gone_authors
    UNION ALL SELECT 'editions', isbn10, direct FROM gone_editions
    UNION ALL SELECT 'work_authors', wid || '|' || aid, false FROM work_authors
        WHERE wid IN (FROM gone_works) OR aid IN (FROM gone_authors)
    UNION ALL SELECT 'bios', aid || '|' || bid, false FROM bios SEMI JOIN gone_authors USING (aid)
    UNION ALL SELECT 'ratings', rid::TEXT, false FROM ratings SEMI JOIN gone_works USING (wid)
    UNION ALL SELECT 'digital_editions', isbn10, false
        FROM digital_editions SEMI JOIN gone_editions USING (isbn10)
    UNION ALL SELECT 'physical_editions', isbn10, false
        FROM physical_editions SEMI JOIN gone_editions USING (isbn10)
)"""
