"""DuckDB SQL equivalents of the ``reports`` queries with default parameters."""

from shelfspark.queries.common_sql import EDITION_TYPES

WORKS_PUBLISHED_AFTER = (
    "SELECT title FROM works WHERE first_publish_date > '2000-01-01'"
)

RATING_BY_ID = "SELECT rid, wid, cnt, avg_rating FROM ratings WHERE rid = 1"

UNRATED_WORKS = (
    "SELECT title FROM ratings JOIN works USING (wid) WHERE avg_rating IS NULL"
)

ISBN_COUNT_PER_WORK = """
SELECT wid, title, count(*) AS isbn10_count FROM works JOIN editions USING (wid) GROUP BY ALL
"""

PROLIFIC_AUTHORS = """
SELECT any_value(name) AS name, count(*) AS works_count
FROM work_authors SEMI JOIN works USING (wid) JOIN authors USING (aid)
GROUP BY aid HAVING works_count >= 2
"""

WORK_EDITIONS_BY_TITLE = """
SELECT row_number() OVER (ORDER BY title, isbn10) AS position, title, wid, isbn10
FROM works JOIN editions USING (wid)
"""

WORKS_WITH_FORMAT = """
SELECT title FROM works SEMI JOIN (
    SELECT wid FROM editions JOIN physical_editions USING (isbn10) WHERE type = 'paperback'
) USING (wid)
"""

WORKS_WITH_RATING = """
SELECT title FROM works SEMI JOIN (FROM ratings WHERE avg_rating = 2.50) USING (wid)
"""

_WITH_DIGITAL = (
    "SELECT editions.isbn10, form FROM editions {} JOIN digital_editions USING (isbn10)"
)
EDITION_DIGITAL_INNER = _WITH_DIGITAL.format("INNER")
EDITION_DIGITAL_LEFT = _WITH_DIGITAL.format("LEFT")
EDITION_DIGITAL_RIGHT = _WITH_DIGITAL.format("RIGHT")
EDITION_DIGITAL_FULL = _WITH_DIGITAL.format("FULL")

EDITION_OVERLAP = """
SELECT isbn10 AS digital_isbn10, isbn10 AS physical_isbn10
FROM (SELECT isbn10 FROM digital_editions INTERSECT SELECT isbn10 FROM physical_editions)
"""

EDITION_COVERAGE = f"""
WITH {EDITION_TYPES}
SELECT isbn10 AS edition_isbn10, wid AS work_id, publish_date, edition_type FROM edition_types
"""

EITHER_AUTHORS_BAG = "SELECT aid FROM work_authors WHERE wid IN ('BK1W', 'BK2W')"
EITHER_AUTHORS = f"{EITHER_AUTHORS_BAG} GROUP BY aid"
SHARED_AUTHORS = f"{EITHER_AUTHORS} HAVING count(DISTINCT wid) = 2"

OTHER_WORKS = "SELECT wid FROM work_authors WHERE aid = 'BK1A' EXCEPT SELECT 'BK1W'"

WORKS_NOT_IN = """
SELECT 'editions' AS list_name, wid FROM works WHERE wid NOT IN (SELECT wid FROM editions)
UNION ALL SELECT 'load_list', wid FROM works WHERE wid NOT IN (SELECT wid FROM load_list)
"""

_NAMED_AIDS = (
    "(SELECT coalesce(list(aid), []) FROM authors WHERE name = 'Orvaneth Quellmick')"
)

REQUIRED_AUTHOR_PAIRS = f"SELECT wid, unnest({_NAMED_AIDS}) AS aid FROM work_authors"

DIVIDE_BY_AUTHOR_NAME = f"""
SELECT title FROM works JOIN work_authors USING (wid)
GROUP BY wid, title HAVING list_has_all(list(aid), {_NAMED_AIDS})
"""

DIVIDE_ALL_NAMES = """
WITH bearers AS (SELECT name, list(aid) AS wanted FROM authors GROUP BY name),
credited AS (SELECT wid, list(aid) AS aids FROM work_authors GROUP BY wid)
SELECT DISTINCT name, wid, title, len(wanted) AS author_count
FROM bearers JOIN authors USING (name) JOIN work_authors USING (aid)
JOIN credited USING (wid) JOIN works USING (wid)
WHERE list_has_all(aids, wanted)
"""

ADMIN_VIEW = """
SELECT works.*, avg_rating, cnt, isbn10
FROM works LEFT JOIN ratings USING (wid) LEFT JOIN editions USING (wid)
"""

USER_VIEW = """
SELECT title, first_publish_date, avg_rating
FROM works LEFT JOIN (FROM editions LEFT JOIN ratings USING (wid)) USING (wid)
"""

AUTHOR_WORKS_VIEW = "SELECT wid, aid FROM work_authors WHERE aid = 'BK1A'"

_SUITE = {
    "works_published_after": WORKS_PUBLISHED_AFTER,
    "rating_by_id": RATING_BY_ID,
    "isbn_count_per_work": ISBN_COUNT_PER_WORK,
    "prolific_authors": PROLIFIC_AUTHORS,
    "work_editions_by_title": WORK_EDITIONS_BY_TITLE,
    "edition_digital_inner": EDITION_DIGITAL_INNER,
    "edition_digital_left": EDITION_DIGITAL_LEFT,
    "edition_digital_right": EDITION_DIGITAL_RIGHT,
    "edition_digital_full": EDITION_DIGITAL_FULL,
    "unrated_works": UNRATED_WORKS,
    "works_with_format": WORKS_WITH_FORMAT,
    "works_with_rating": WORKS_WITH_RATING,
    "shared_authors": SHARED_AUTHORS,
    "either_authors": EITHER_AUTHORS,
    "either_authors_bag": EITHER_AUTHORS_BAG,
    "other_works": OTHER_WORKS,
    "edition_overlap": EDITION_OVERLAP,
    "edition_coverage": EDITION_COVERAGE,
    "divide_by_author_name": DIVIDE_BY_AUTHOR_NAME,
}
REPORT_SUITE = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count FROM ({sql})"
    for name, sql in _SUITE.items()
)
