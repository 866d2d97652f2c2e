"""DuckDB SQL equivalents of the ``loading`` queries."""

from shelfspark.queries.common_sql import LOAD
from shelfspark.schema import TABLES

INGEST_CATALOG = f"WITH {LOAD} SELECT listed_wid, list_pos, wid, outcome FROM verdicts"

INGEST_FIRST_LOAD = f"""
WITH {LOAD}
SELECT offered_works.*, avg_rating, cnt, isbn10
FROM offered_works LEFT JOIN offered_ratings USING (wid) LEFT JOIN offered_editions USING (wid)
"""

INGEST_REJECTS = f"""
WITH {LOAD},
wanted(listed_wid, stage, item, feed, request_key) AS (
    SELECT listed_wid, 'work', NULL, 'works', listed_wid FROM listed
    UNION SELECT listed_wid, 'author', aid, 'authors', aid
        FROM credits SEMI JOIN accepted USING (listed_wid)
    UNION SELECT listed_wid, 'rating', wid, 'ratings', wid FROM accepted
    UNION SELECT listed_wid, 'edition', wid, 'editions', wid FROM accepted
),
tried AS (
    SELECT feed, request_key, if(bool_or(status = 200), 'bad_body', 'failed') AS reason
    FROM responses GROUP BY ALL
)
SELECT listed_wid, stage, item, coalesce(reason, 'not_fetched') AS reason
FROM wanted ANTI JOIN good USING (feed, request_key) LEFT JOIN tried USING (feed, request_key)
UNION ALL SELECT listed_wid, outcome[5:], NULL, 'quarantined' FROM verdicts WHERE outcome ^@ 'bad_'
UNION ALL SELECT listed_wid, 'isbn', raw_isbn, 'invalid_isbn'
    FROM accepted JOIN candidates USING (wid) WHERE isbn10 IS NULL
"""

_AFTER_LOAD = f"""{LOAD},
bio_offers AS (
    SELECT aid[:20] AS aid,
        (SELECT coalesce(max(bid), 0) FROM bios)
            + row_number() OVER (ORDER BY list_pos, credit_pos, source) AS bid,
        b_text, source
    FROM (
        SELECT list_pos, credit_pos, aid, bio AS b_text, 'OpenLib' AS source
        FROM accepted_credits WHERE bio <> ''
        UNION ALL SELECT list_pos, credit_pos, aid, b_text, 'Wikipedia'
        FROM accepted_credits JOIN encyclopedia USING (name)
    )
),
format_offers AS (
    SELECT kind, isbn10, physical_format[:30] AS format FROM isbn_offers
    QUALIFY row_number() OVER (PARTITION BY kind, isbn10 ORDER BY list_pos, entry_pos) = 1
),
loaded_works AS (FROM works UNION ALL FROM offered_works ANTI JOIN works USING (wid)),
loaded_authors AS (
    FROM authors UNION SELECT aid[:20], name[:255] FROM accepted_credits
    WHERE aid[:20] NOT IN (SELECT aid FROM authors)
),
loaded_work_authors AS (FROM work_authors UNION SELECT wid[:20], aid[:20] FROM accepted_credits),
loaded_bios AS (
    FROM bios UNION ALL FROM bio_offers ANTI JOIN bios USING (aid, source)
    QUALIFY row_number() OVER (PARTITION BY aid, source ORDER BY bid) = 1
),
loaded_ratings AS (
    FROM ratings UNION ALL
    SELECT place + (SELECT coalesce(max(rid), 0) FROM ratings), wid, cnt, avg_rating
    FROM offered_ratings
),
loaded_editions AS (
    FROM editions UNION ALL
    SELECT isbn10, wid, publish_date FROM offered_editions ANTI JOIN editions USING (isbn10)
),
loaded_digital_editions AS (
    FROM digital_editions UNION ALL SELECT isbn10, format
    FROM format_offers ANTI JOIN digital_editions USING (isbn10) WHERE kind = 'digital'
),
loaded_physical_editions AS (
    FROM physical_editions UNION ALL SELECT isbn10, format
    FROM format_offers ANTI JOIN physical_editions USING (isbn10) WHERE kind = 'physical'
)"""

LOAD_WORKS = f"WITH {_AFTER_LOAD} SELECT * FROM loaded_works"
LOAD_AUTHORS = f"WITH {_AFTER_LOAD} SELECT * FROM loaded_authors"
LOAD_WORK_AUTHORS = f"WITH {_AFTER_LOAD} SELECT * FROM loaded_work_authors"
LOAD_BIOS = f"WITH {_AFTER_LOAD} SELECT * FROM loaded_bios"
LOAD_RATINGS = f"WITH {_AFTER_LOAD} SELECT * FROM loaded_ratings"
LOAD_EDITIONS = f"WITH {_AFTER_LOAD} SELECT * FROM loaded_editions"

LOAD_FORMATS = f"""
WITH {_AFTER_LOAD}
SELECT 'digital' AS kind, isbn10, form AS format FROM loaded_digital_editions
UNION ALL SELECT 'physical', isbn10, type FROM loaded_physical_editions
"""

INGEST_RESUME = f"WITH {_AFTER_LOAD} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_before,
        count(*) AS rows_after FROM loaded_{name}""" for name in TABLES
)
