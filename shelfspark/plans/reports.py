"""Standard catalogue reports. String comparisons are exact and duplicate rows are preserved."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.operators.division import divide, divide_each
from shelfspark.operators.joins import semi_join, not_in, skew_join, union_all
from shelfspark.operators.ordering import number_rows
from shelfspark.operators.pairs import tiled_cross_join, repeat_rows

EDITION_TYPES = ["None", "Digital", "Physical", "Both"]


def works_published_after(catalog: Catalog, date_text: str) -> DataFrame:
    """Return the titles first published after ``date_text``, comparing dates as strings."""
    return catalog.works.filter(F.col("first_publish_date") > date_text).select("title")


def rating_by_id(catalog: Catalog, rid: int) -> DataFrame:
    """Return the rating row with the given id, if any."""
    return catalog.ratings.filter(F.col("rid") == rid)


def unrated_works(catalog: Catalog) -> DataFrame:
    """Return the work's title for each rating row with a null average."""
    unrated_counts = (
        catalog.ratings.filter(F.col("avg_rating").isNull()).groupBy("wid").count()
    )
    return repeat_rows(
        catalog.works.join(unrated_counts, "wid").select("title", "count"), "count"
    )


def isbn_count_per_work(catalog: Catalog) -> DataFrame:
    """Count ISBNs per work, omitting works that have none."""
    counts = catalog.editions.groupBy("wid").agg(F.count("*").alias("isbn10_count"))
    return catalog.works.select("wid", "title").join(counts, "wid")


def prolific_authors(catalog: Catalog, min_works: int) -> DataFrame:
    """Return authors with at least ``min_works`` stored works, grouped by id rather than name."""
    links = skew_join(catalog.work_authors, catalog.works, "wid", "left_semi")
    counts = links.groupBy("aid").agg(F.count("*").alias("works_count"))
    return (
        catalog.authors.join(counts, "aid", "left")
        .fillna({"works_count": 0})
        .filter(F.col("works_count") >= min_works)
        .select("name", "works_count")
    )


def get_work_editions(catalog: Catalog) -> DataFrame:
    """Return one row per work and ISBN."""
    return skew_join(catalog.editions, catalog.works, "wid").select(
        "title", "wid", "isbn10"
    )


def work_editions_by_title(
    catalog: Catalog, collation: str = "UTF8_BINARY"
) -> DataFrame:
    """Return ``get_work_editions`` with each row's ``position`` in title order.

    The ISBN is the tiebreaker, so the sort can split a work with many editions across partitions.
    """
    editions = get_work_editions(catalog)
    order_by = [F.collate("title", collation), "isbn10"]
    return number_rows(editions, order_by, "position").rows.select(
        "position", *editions.columns
    )


def works_with_format(catalog: Catalog, physical_type: str) -> DataFrame:
    """Return the titles of works that have an edition in exactly the given physical format."""
    matching_formats = catalog.physical_editions.filter(F.col("type") == physical_type)
    editions = catalog.editions.join(matching_formats, "isbn10", "left_semi")
    return semi_join(catalog.works, editions, "wid").select("title")


def works_with_rating(catalog: Catalog, avg_rating: Decimal) -> DataFrame:
    """Return the titles of works that have a rating with exactly the given average."""
    ratings = catalog.ratings.filter(F.col("avg_rating") == F.lit(avg_rating))
    return semi_join(catalog.works, ratings, "wid").select("title")


def editions_with_digital(catalog: Catalog, how: str) -> DataFrame:
    """Join editions to digital editions (inner, left, right or full) and return (isbn10, form).

    ``isbn10`` always comes from the editions table.
    """
    digital = catalog.digital_editions.withColumnRenamed("isbn10", "digital_isbn10")
    joined = catalog.editions.join(
        digital, F.col("isbn10") == F.col("digital_isbn10"), how
    )
    return joined.select("isbn10", "form")


def edition_overlap(catalog: Catalog) -> DataFrame:
    """Return the ISBNs present in both format tables."""
    overlap = catalog.digital_editions.join(catalog.physical_editions, "isbn10")
    return overlap.select("isbn10", "isbn10").toDF("digital_isbn10", "physical_isbn10")


def editions_with_kinds(catalog: Catalog) -> DataFrame:
    """Return editions with ``digital`` and ``physical`` flags for presence in each format table."""
    digital = catalog.digital_editions.select("isbn10", F.lit(True).alias("digital"))
    physical = catalog.physical_editions.select("isbn10", F.lit(True).alias("physical"))
    flagged = catalog.editions.join(digital, "isbn10", "left").join(
        physical, "isbn10", "left"
    )
    return flagged.fillna(False, ["digital", "physical"])


def edition_type() -> Column:
    """Map the flags from ``editions_with_kinds`` to a label in ``EDITION_TYPES``."""
    return F.lit(EDITION_TYPES)[
        F.col("digital").cast("int") + 2 * F.col("physical").cast("int")
    ]


def edition_coverage(catalog: Catalog) -> DataFrame:
    """Classify each edition by the format tables it appears in."""
    return editions_with_kinds(catalog).select(
        F.col("isbn10").alias("edition_isbn10"),
        F.col("wid").alias("work_id"),
        "publish_date",
        edition_type().alias("edition_type"),
    )


def get_credits_for_works(catalog: Catalog, *wids: str) -> DataFrame:
    """Return the author ids linked to the given works, one row per link, without deduplicating."""
    return catalog.work_authors.filter(F.col("wid").isin(*wids)).select("aid")


def shared_authors(catalog: Catalog, first_wid: str, second_wid: str) -> DataFrame:
    """Return the authors credited on both works."""
    return get_credits_for_works(catalog, first_wid).intersect(
        get_credits_for_works(catalog, second_wid)
    )


def either_authors(catalog: Catalog, first_wid: str, second_wid: str) -> DataFrame:
    """Return the distinct authors credited on either work."""
    return get_credits_for_works(catalog, first_wid, second_wid).distinct()


def other_works(catalog: Catalog, aid: str, excluded_wid: str) -> DataFrame:
    """Return an author's works other than ``excluded_wid``."""
    is_other_work = (F.col("aid") == aid) & (F.col("wid") != excluded_wid)
    return catalog.links.filter(is_other_work).select("wid")


def works_not_in(catalog: Catalog, **wid_lists: DataFrame) -> DataFrame:
    """Return the works absent from each named list of wids, using SQL ``NOT IN`` null semantics."""
    return union_all(
        not_in(catalog.works, wids, "wid").select(F.lit(name).alias("list_name"), "wid")
        for name, wids in wid_lists.items()
    )


def _find_authors_by_name(catalog: Catalog, name: str) -> DataFrame:
    return catalog.authors.filter(F.col("name") == name).select("aid")


def required_author_pairs(catalog: Catalog, name: str) -> DataFrame:
    """Cross join each link's work with every author named ``name``.

    These are the (wid, aid) pairs required by relational division.
    """
    return tiled_cross_join(
        catalog.work_authors, _find_authors_by_name(catalog, name).toDF("named")
    ).select("wid", F.col("named").alias("aid"))


def divide_by_author_name(catalog: Catalog, name: str) -> DataFrame:
    """Return the titles of linked works that credit every author with the given name."""
    quotient = divide(
        catalog.work_authors, _find_authors_by_name(catalog, name), "wid", "aid"
    )
    return catalog.works.join(quotient, "wid", "left_semi").select("title")


def divide_all_names(catalog: Catalog) -> DataFrame:
    """For each author name, return the works that credit every author with that name."""
    quotient = divide_each(
        catalog.work_authors, catalog.authors, "wid", "aid", label="name"
    )
    return skew_join(quotient, catalog.works, "wid").select(
        "name", "wid", "title", F.col("item_count").alias("author_count")
    )
