"""DuckDB reference queries for ``edits``. Edit log replay has no practical SQL equivalent."""

from shelfspark.queries.common_sql import (
    CASCADE,
    CURRENT_RATINGS,
    FEEDS,
    fits_length,
    is_json_object,
    extract_rating_values,
)

_PARSEABLE_EDITS = f"""
readable AS MATERIALIZED (SELECT DISTINCT * FROM catalog_edits WHERE {is_json_object("payload")})"""

CASCADE_DELETE = f"""
WITH {CASCADE} SELECT table_name, row_key, if(direct, 'direct', 'cascade') AS cause FROM removed
"""

INSERT_IGNORE_WORKS = f"""
WITH {_PARSEABLE_EDITS},
offers AS (
    SELECT edit_id, row_key, payload ->> 'title' AS title, payload ->> 'first_publish_date' AS date
    FROM readable WHERE op = 'insert' AND table_name = 'works'
)
SELECT * FROM works UNION ALL
SELECT row_key[:20], title[:255], date[:50] FROM offers
WHERE row_key IS NOT NULL AND title IS NOT NULL AND row_key[:20] NOT IN (SELECT wid FROM works)
    AND {fits_length("row_key", 20)} AND {fits_length("title", 255)} AND {fits_length("date", 50)}
QUALIFY row_number() OVER (PARTITION BY row_key[:20] ORDER BY edit_id) = 1
"""

UPSERT_EDITIONS = f"""
WITH {_PARSEABLE_EDITS},
sound AS (
    SELECT edit_id, op, row_key AS isbn10,
        json_exists(payload, 'wid') AS sets_wid, (payload ->> 'wid')[:20] AS wid,
        json_exists(payload, 'publish_date') AS sets_date,
        (payload ->> 'publish_date')[:50] AS publish_date
    FROM readable
    WHERE op IN ('insert', 'update') AND table_name = 'editions'
        AND regexp_full_match(row_key, '[0-9]{{9}}[0-9X]')
        AND (wid IN (SELECT wid FROM works) OR op = 'update' AND NOT sets_wid)
        AND {fits_length("payload ->> 'wid'", 20)} AND {fits_length("payload ->> 'publish_date'", 50)}
),
origins AS (
    SELECT *, NULL AS edit_id FROM editions UNION ALL
    SELECT isbn10, wid, publish_date, edit_id FROM sound ANTI JOIN editions USING (isbn10)
    WHERE op = 'insert' QUALIFY row_number() OVER (PARTITION BY isbn10 ORDER BY edit_id) = 1
),
history AS (
    SELECT *, true AS sets_wid, true AS sets_date FROM origins UNION ALL BY NAME
    SELECT s.* FROM sound s JOIN origins o USING (isbn10)
    WHERE op = 'update' AND (o.edit_id IS NULL OR s.edit_id > o.edit_id)
)
SELECT isbn10, last(wid ORDER BY edit_id NULLS FIRST) FILTER (sets_wid) AS wid,
    last(publish_date ORDER BY edit_id NULLS FIRST) FILTER (sets_date) AS publish_date
FROM history GROUP BY isbn10
"""

APPEND_RATINGS = f"""
WITH {_PARSEABLE_EDITS},
offers AS (
    SELECT edit_id, row_key[:20] AS wid, {extract_rating_values("payload", "$.cnt", "$.avg_rating")}
    FROM readable WHERE op = 'insert' AND table_name = 'ratings' AND {fits_length("row_key", 20)}
)
SELECT * FROM ratings UNION ALL
SELECT (SELECT coalesce(max(rid), 0) FROM ratings) + row_number() OVER (ORDER BY edit_id),
    wid, cnt, avg_rating
FROM offers SEMI JOIN works USING (wid) WHERE fit
"""

REFRESH_RATINGS = f"""
WITH {FEEDS}, {CURRENT_RATINGS}
SELECT wid, p.cnt, p.avg_rating,
    CASE WHEN rid IS NULL THEN 'inserted'
        WHEN p.cnt IS DISTINCT FROM r.cnt OR p.avg_rating IS DISTINCT FROM r.avg_rating
        THEN 'updated' ELSE 'unchanged' END AS change
FROM latest_polls p SEMI JOIN works USING (wid) LEFT JOIN current_ratings r USING (wid)
UNION ALL SELECT wid, cnt, avg_rating, 'unchanged'
FROM current_ratings SEMI JOIN works USING (wid) ANTI JOIN polls USING (wid)
"""
