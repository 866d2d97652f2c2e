"""Summaries and rankings of authors, works, dates and formats.

Editions and ratings are reduced to one row per work before they are joined to the author links, to
avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.dates import is_valid_date, extract_month_and_day, year_of
from shelfspark.functions.text import plain
from shelfspark.operators.joins import skew_join
from shelfspark.operators.winners import top_per_group
from shelfspark.plans.ratings import current_ratings
from shelfspark.plans.reports import EDITION_TYPES, edition_type, editions_with_kinds
from shelfspark.scratch import materialize


def author_profiles(catalog: Catalog) -> DataFrame:
    """Return each author's mean rating and work, ISBN, digital ISBN, vote and biography counts."""
    digital_isbns = catalog.digital_editions.select(
        "isbn10", F.lit(True).alias("digital")
    )
    isbn_counts = (
        catalog.editions.join(digital_isbns, "isbn10", "left")
        .groupBy("wid")
        .agg(F.count("*").alias("isbns"), F.count("digital").alias("digital"))
    )
    ratings = current_ratings(catalog.ratings).filter(
        (F.col("cnt") > 0) & F.isnotnull("avg_rating")
    )
    works = catalog.works.join(isbn_counts, "wid", "left").join(ratings, "wid", "left")
    weighted_rating_sum = F.sum(F.col("avg_rating") * F.col("cnt")).cast("double")
    author_stats = (
        skew_join(catalog.links, works, "wid")
        .groupBy("aid")
        .agg(
            F.count("*").alias("work_count"),
            F.sum("isbns").alias("isbn_count"),
            F.sum("digital").alias("digital_count"),
            F.sum("cnt").alias("votes"),
            (weighted_rating_sum / F.sum("cnt")).alias("mean_rating"),
        )
    )
    bios_by_author = catalog.bios.filter(F.col("b_text") != "").groupBy("aid")
    return (
        catalog.authors.join(author_stats, "aid", "left")
        .join(bios_by_author.agg(F.count("*").alias("bio_count")), "aid", "left")
        .fillna(0, ["work_count", "isbn_count", "digital_count", "votes", "bio_count"])
    )


def work_cards(catalog: Catalog) -> DataFrame:
    """Return one denormalised row per work: author names, current rating and edition statistics."""
    credits = skew_join(catalog.work_authors, catalog.authors, "aid")
    sorted_authors = F.sort_array(F.collect_set(F.struct("aid", "name")))
    author_names = credits.groupBy("wid").agg(
        sorted_authors["name"].alias("author_names")
    )
    edition_stats = (
        editions_with_kinds(catalog)
        .withColumn("year", year_of(F.col("publish_date")))
        .groupBy("wid")
        .agg(
            F.count("*").alias("isbn_count"),
            F.count_if("digital").alias("digital_count"),
            F.count_if("physical").alias("physical_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return (
        catalog.works.select("wid", "title")
        .join(author_names, "wid", "left")
        .join(
            current_ratings(catalog.ratings).select("wid", "avg_rating"), "wid", "left"
        )
        .join(edition_stats, "wid", "left")
        .withColumn("author_names", F.coalesce("author_names", F.array()))
        .fillna(0, ["isbn_count", "digital_count", "physical_count"])
    )


def parse_publish_dates(editions: DataFrame) -> DataFrame:
    """Parse each edition's year, month and day. An unrecognised date yields at most a year.

    Publish dates have low cardinality, so each distinct string is parsed only once.
    """
    raw_date = F.col("publish_date")
    parts = F.col("parts")
    recognised = F.col("recognised")
    month, day = F.get(parts, 0), F.get(parts, 1)
    dates = materialize(
        editions.select(raw_date)
        .distinct()
        .withColumns(
            {"year": year_of(raw_date), "parts": extract_month_and_day(raw_date)}
        )
        .withColumn(
            "recognised", parts.isNotNull() & is_valid_date(F.col("year"), month, day)
        )
        .withColumns(
            {"month": F.when(recognised, month), "day": F.when(recognised, day)}
        )
        .drop("parts")
    )
    parsed = skew_join(editions, dates, "publish_date", "left").fillna(
        {"recognised": False}
    )
    return parsed.select("isbn10", "year", "month", "day", "recognised")


def formats_by_decade(catalog: Catalog) -> DataFrame:
    """Count ISBNs and distinct works per decade and edition type, with ``all`` for totals.

    Editions are pre-aggregated by work and decade, with a column for each type. The distinct work
    count is then a row count, which shuffles far less data than a cube with a distinct count.
    """
    decade = (F.floor(year_of(F.col("publish_date")) / 10) * 10).cast("string")
    decades = F.explode(F.array(F.coalesce(decade, F.lit("unknown")), F.lit("all")))
    type_counts = [
        F.count_if(edition_type() == name).alias(name) for name in EDITION_TYPES
    ]
    return (
        editions_with_kinds(catalog)
        .withColumn("decade", decades)
        .groupBy("wid", "decade")
        .agg(F.count("*").alias("all"), *type_counts)
        .unpivot("decade", ["all", *EDITION_TYPES], "edition_type", "isbns")
        .filter(F.col("isbns") > 0)
        .groupBy("decade", "edition_type")
        .agg(F.sum("isbns").alias("isbn_count"), F.count("*").alias("work_count"))
    )


def union_format_tables(catalog: Catalog) -> DataFrame:
    """Union the digital and physical edition tables as (kind, isbn10, format)."""
    digital = catalog.digital_editions.select(F.lit("digital"), "isbn10", "form")
    physical = catalog.physical_editions.select(F.lit("physical"), "isbn10", "type")
    return digital.union(physical).toDF("kind", "isbn10", "format")


def format_spellings(catalog: Catalog) -> DataFrame:
    """Group formats ignoring case and spacing, count their spellings and pick the most common."""
    spellings = (
        union_format_tables(catalog)
        .groupBy("kind", F.col("format").alias("spelling"))
        .count()
    )
    most_common = F.min(F.struct(-F.col("count"), "spelling"))["spelling"]
    return (
        spellings.filter(F.trim("spelling") != "")
        .groupBy("kind", plain(F.col("spelling")).alias("format"))
        .agg(
            F.sum("count").alias("isbn_count"),
            F.count("*").alias("spelling_count"),
            most_common.alias("usual_spelling"),
        )
    )


def top_works_per_author(catalog: Catalog, min_votes: int, top_n: int) -> DataFrame:
    """Return each author's ``top_n`` highest-rated works with at least ``min_votes`` votes."""
    is_eligible = F.isnotnull("avg_rating") & (F.col("cnt") >= min_votes)
    works = catalog.works.join(
        current_ratings(catalog.ratings).filter(is_eligible), "wid"
    )
    order_by = [F.desc("avg_rating"), F.desc("cnt"), F.asc("wid")]
    top_works = top_per_group(
        skew_join(catalog.links, works, "wid"), "aid", order_by, top_n
    )
    matched_works = top_works.join(catalog.authors, "aid", "left_semi")
    return matched_works.select("aid", "rank", "wid", "title", "avg_rating", "cnt")


def more_by_author(catalog: Catalog, top_n: int) -> DataFrame:
    """For each work, return the ``top_n`` other works that share an author, ranked by vote count.

    A suggestion is always among the shared author's ``top_n + 1`` works with the most votes. Only
    those are joined to the author's works, which is exact and linear in the number of links.
    """
    works = catalog.works.join(current_ratings(catalog.ratings), "wid", "left")
    works = works.select("wid", F.coalesce("cnt", F.lit(0)).alias("votes"))
    order_by = [F.desc("votes"), F.asc("other_wid")]
    author_works = skew_join(catalog.links, works, "wid").withColumnRenamed(
        "wid", "other_wid"
    )
    top_works = top_per_group(author_works, "aid", order_by, top_n + 1)
    candidates = (
        skew_join(catalog.work_authors, top_works, "aid")
        .filter(F.col("wid") != F.col("other_wid"))
        .select("wid", "other_wid", "votes")
        .distinct()
    )
    suggestions = top_per_group(candidates, "wid", order_by, top_n).join(
        catalog.works, "wid"
    )
    return suggestions.select("wid", "rank", "other_wid", "votes")
