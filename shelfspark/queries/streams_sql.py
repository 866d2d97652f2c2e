"""DuckDB SQL equivalents of the final ``streams`` results over all available input."""

from shelfspark.queries.common_sql import (
    CASCADE,
    DECLARED_COLUMNS,
    FEEDS,
    LOAD,
    STORED_ROWS,
    fits_length,
)

STREAM_INGEST_CATALOG = f"""
WITH {LOAD}
SELECT listed_wid, outcome = 'accepted' AS accepted, count(isbn10) AS isbns_added
FROM verdicts
LEFT JOIN (FROM offered_editions ANTI JOIN editions USING (isbn10)) USING (listed_wid)
GROUP BY ALL
"""

STREAM_LOAD_EDITIONS = f"""
WITH {FEEDS}
SELECT * FROM editions UNION ALL
SELECT isbn10, wid[:20], publish_date[:50] FROM all_candidates ANTI JOIN editions USING (isbn10)
WHERE isbn10 IS NOT NULL AND {fits_length("wid", 20)} AND {fits_length("publish_date", 50)}
QUALIFY row_number() OVER (PARTITION BY isbn10 ORDER BY fetch_seq, entry_pos) = 1
"""

STREAM_CASCADE_DELETE = f"""
WITH {CASCADE}, {DECLARED_COLUMNS}, {STORED_ROWS},
counts AS (
    SELECT table_name,
        (SELECT count(*) FROM stored_rows WHERE table_name = t.table_name) AS rows_before,
        (SELECT count(*) FROM removed WHERE table_name = t.table_name) AS rows_removed
    FROM table_names t
)
SELECT table_name, rows_before - rows_removed AS rows_left, rows_removed FROM counts
"""

STREAM_FIRST_DOCUMENTS = f"""
WITH {FEEDS} SELECT feed, request_key, fetch_seq, fetched_at, body FROM good WHERE is_document
"""

STREAM_LATEST_RATINGS = (
    f"WITH {FEEDS} SELECT wid, cnt, avg_rating, fetched_at FROM latest_polls"
)

STREAM_FETCH_HEALTH = f"""
WITH {FEEDS},
judged AS (SELECT DISTINCT *, fetch_seq IN (SELECT fetch_seq FROM good) AS is_good FROM responses)
SELECT feed, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) FILTER (is_good) AS good_count,
    count(*) FILTER (status = 200 AND NOT is_good) AS bad_body_count,
    count(*) FILTER (status = 429) AS throttled_count,
    count(*) FILTER (coalesce(status, 0) NOT IN (200, 429)) AS failed_count
FROM judged GROUP BY ALL
"""

STREAM_READY_WORKS = f"""
WITH {FEEDS},
edition_lists AS (
    SELECT request_key AS wid, fetched_at FROM good WHERE feed = 'editions' AND is_document
)
SELECT request_key, w.wid, r.wid IS NOT NULL AS has_rating, e.wid IS NOT NULL AS has_editions,
    if(has_rating AND has_editions, greatest(w.fetched_at, r.fetched_at, e.fetched_at), NULL)
        AS ready_at
FROM work_documents w LEFT JOIN rating_documents r USING (wid) LEFT JOIN edition_lists e USING (wid)
"""
