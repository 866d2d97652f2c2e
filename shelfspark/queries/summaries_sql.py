"""DuckDB SQL equivalents of the non-approximate ``summaries`` queries with default parameters."""

from shelfspark.queries.common_sql import (
    CURRENT_RATINGS,
    EDITION_TYPES,
    LINKS,
    normalize_text,
    extract_year,
)

AUTHOR_PROFILES = f"""
WITH {CURRENT_RATINGS}, {EDITION_TYPES},
links AS (FROM {LINKS} SEMI JOIN works USING (wid)),
isbns AS (FROM links JOIN edition_types USING (wid)),
voted AS (FROM links JOIN current_ratings USING (wid) WHERE cnt > 0 AND avg_rating IS NOT NULL)
SELECT aid, name,
    (SELECT count(*) FROM links WHERE aid = a.aid) AS work_count,
    (SELECT count(*) FROM isbns WHERE aid = a.aid) AS isbn_count,
    (SELECT count(*) FROM isbns WHERE aid = a.aid AND digital) AS digital_count,
    (SELECT coalesce(sum(cnt), 0)::BIGINT FROM voted WHERE aid = a.aid) AS votes,
    (SELECT sum(avg_rating * cnt)::DOUBLE / sum(cnt) FROM voted WHERE aid = a.aid) AS mean_rating,
    (SELECT count(*) FROM bios WHERE aid = a.aid AND b_text <> '') AS bio_count
FROM authors a
"""

WORK_CARDS = f"""
WITH {CURRENT_RATINGS}, {EDITION_TYPES},
names AS (
    SELECT wid, list(name ORDER BY aid) AS names FROM {LINKS} JOIN authors USING (aid)
    GROUP BY wid
)
SELECT wid, title, coalesce(names, []) AS author_names, avg_rating, count(isbn10) AS isbn_count,
    count(*) FILTER (digital) AS digital_count, count(*) FILTER (physical) AS physical_count,
    min({extract_year("publish_date")}) AS first_year, max({extract_year("publish_date")}) AS last_year
FROM works LEFT JOIN names USING (wid) LEFT JOIN current_ratings USING (wid)
LEFT JOIN edition_types USING (wid) GROUP BY ALL
"""

PARSE_PUBLISH_DATES = rf"""
WITH months AS (
    SELECT number::INT AS number, unnest(list_distinct([full_name, full_name[:3]])) AS name
    FROM (
        SELECT range AS number, lower(monthname(make_date(2000, range, 1))) AS full_name
        FROM range(1, 13)
    )
),
shaped AS (
    SELECT isbn10, {extract_year("publish_date")} AS year, lower(trim(publish_date, ' ')) AS text,
        text.regexp_replace('[a-z]+', 'N', 'g').regexp_replace('\d{{4}}', 'Y', 'g')
            .regexp_replace('\d\d?', 'D', 'g') AS shape,
        regexp_extract(text, '[a-z]+') AS name,
        regexp_extract_all(regexp_replace(text, '\d{{4}}', ''), '\d\d?')::INT[] AS numbers
    FROM editions
),
parsed AS (
    SELECT isbn10, year, if(name = '', numbers[1], coalesce(number, 0)) AS month,
        numbers[if(name = '', 2, 1)] AS day,
        coalesce(
            shape IN ('Y', 'Y-D', 'Y D', 'Y-D-D', 'N Y', 'N D, Y', 'Y N', 'Y N D') AND year > 0
                AND try(make_date(year, coalesce(month, 1), coalesce(day, 1))) IS NOT NULL,
            false
        ) AS recognised
    FROM shaped LEFT JOIN months USING (name)
)
SELECT isbn10, year, if(recognised, month, NULL) AS month, if(recognised, day, NULL) AS day,
    recognised
FROM parsed
"""

FORMATS_BY_DECADE = f"""
WITH {EDITION_TYPES},
by_decade AS (
    SELECT wid, edition_type AS own_type,
        unnest([coalesce(({extract_year("publish_date")} // 10 * 10)::TEXT, 'unknown'), 'all']) AS decade
    FROM edition_types
)
SELECT decade, edition_type, count(*) AS isbn_count, count(DISTINCT wid) AS work_count
FROM (SELECT *, unnest([own_type, 'all']) AS edition_type FROM by_decade) GROUP BY ALL
"""

FORMAT_SPELLINGS = f"""
WITH spellings(kind, spelling, copies) AS (
    SELECT 'digital', form, count(*) FROM digital_editions GROUP BY form
    UNION ALL SELECT 'physical', type, count(*) FROM physical_editions GROUP BY type
)
SELECT kind, {normalize_text("spelling")} AS format, sum(copies)::BIGINT AS isbn_count,
    count(*) AS spelling_count, first(spelling ORDER BY copies DESC, spelling) AS usual_spelling
FROM spellings WHERE format <> '' GROUP BY ALL
"""

TOP_WORKS_PER_AUTHOR = f"""
WITH {CURRENT_RATINGS}
SELECT aid,
    (row_number() OVER (PARTITION BY aid ORDER BY avg_rating DESC, cnt DESC, wid))::INT AS rank,
    wid, title, avg_rating, cnt
FROM authors JOIN {LINKS} USING (aid) JOIN works USING (wid) JOIN current_ratings USING (wid)
WHERE avg_rating IS NOT NULL AND cnt >= 5 QUALIFY rank <= 3
"""

MORE_BY_AUTHOR = f"""
WITH {CURRENT_RATINGS},
links AS (FROM {LINKS} SEMI JOIN works USING (wid)),
related AS (
    SELECT DISTINCT a.wid, b.wid AS other_wid, coalesce(cnt, 0) AS votes
    FROM links a JOIN links b USING (aid) LEFT JOIN current_ratings r ON r.wid = b.wid
    WHERE a.wid <> b.wid
)
SELECT wid, (row_number() OVER (PARTITION BY wid ORDER BY votes DESC, other_wid))::INT AS rank,
    other_wid, votes
FROM related QUALIFY rank <= 3
"""
