"""DuckDB reference queries for ``feeds``."""

from shelfspark.queries.common_sql import FEEDS, LOAD

READ_WORK_DOCUMENTS = f"""
WITH {FEEDS} SELECT request_key, fetch_seq, wid, title, first_publish_date, aids FROM work_documents
"""

LISTED_WORK_CREDITS = (
    f"WITH {LOAD} SELECT list_pos, listed_wid, wid, credit_pos, aid FROM credits"
)

READ_AUTHOR_DOCUMENTS = f"WITH {FEEDS} SELECT aid, name, bio FROM author_documents"

READ_RATING_SUMMARIES = (
    f"WITH {FEEDS} SELECT wid, cnt, avg_rating, fit FROM rating_documents"
)

FIRST_SEARCH_HITS = f"WITH {FEEDS} SELECT name, page_title FROM hits"

FIRST_PAGE_EXTRACTS = f"WITH {FEEDS} SELECT * FROM first_pages"

EXPLODE_EDITION_ISBNS = f"""
WITH {FEEDS}
SELECT wid, entry_pos, isbn_pos, raw_isbn, isbn10, publish_date, physical_format, kind
FROM candidates
"""

BACKFILL_BIOS = f"""
WITH {FEEDS}
SELECT aid, page_title, b_text FROM authors JOIN encyclopedia USING (name)
WHERE aid NOT IN (SELECT aid FROM bios WHERE source = 'Wikipedia')
"""

PENDING_FETCHES = f"""
WITH {LOAD},
reached_works AS (SELECT wid FROM listed JOIN work_documents ON request_key = listed_wid),
reached_names AS (SELECT name FROM author_documents SEMI JOIN credits USING (aid) WHERE name <> ''),
needed(feed, request_key) AS (
    SELECT 'works', listed_wid FROM listed
    UNION SELECT unnest(['ratings', 'editions']), wid FROM reached_works
    UNION SELECT 'authors', aid FROM credits
    UNION SELECT 'search', name FROM reached_names
    UNION SELECT 'extracts', page_title FROM hits SEMI JOIN reached_names USING (name)
)
SELECT feed, request_key, count(DISTINCT fetch_seq) AS attempts,
    last(status ORDER BY fetch_seq) AS last_status
FROM needed ANTI JOIN good USING (feed, request_key) LEFT JOIN responses USING (feed, request_key)
WHERE request_key IS NOT NULL
GROUP BY feed, request_key HAVING count(*) FILTER (status = 404) = 0
"""

ISBN_CLAIM_CONFLICTS = f"""
WITH {FEEDS},
claims AS (SELECT isbn10, wid FROM editions UNION SELECT isbn10, wid FROM candidates)
SELECT isbn10, count(*) AS work_count,
    (SELECT wid FROM editions e WHERE e.isbn10 = c.isbn10) AS stored_wid,
    (SELECT arg_min(wid, fetch_seq) FROM candidates f WHERE f.isbn10 = c.isbn10)
        AS first_fetched_wid
FROM claims c WHERE isbn10 IS NOT NULL GROUP BY isbn10 HAVING count(*) > 1
"""

STALE_WORKS = f"""
WITH {FEEDS},
latest AS (
    FROM work_bodies QUALIFY row_number() OVER (PARTITION BY wid ORDER BY fetch_seq DESC) = 1
),
compared AS (
    SELECT wid, unnest(['title', 'first_publish_date']) AS column_name,
        unnest([w.title, w.first_publish_date]) AS stored_value,
        unnest([l.title, l.first_publish_date]) AS fetched_value
    FROM works w JOIN latest l USING (wid)
)
SELECT * FROM compared
WHERE fetched_value IS NOT NULL AND fetched_value IS DISTINCT FROM stored_value
"""

RATING_HISTORY = f"""
WITH {FEEDS},
changes AS (
    FROM polls QUALIFY [cnt::TEXT, avg_rating::TEXT] IS DISTINCT FROM
        lag([cnt::TEXT, avg_rating::TEXT]) OVER (PARTITION BY wid ORDER BY fetched_at, fetch_seq)
)
SELECT wid, row_number() OVER runs AS version, cnt, avg_rating,
    fetched_at AS valid_from, lead(fetched_at) OVER runs AS valid_to
FROM changes WINDOW runs AS (PARTITION BY wid ORDER BY fetched_at, fetch_seq)
"""
