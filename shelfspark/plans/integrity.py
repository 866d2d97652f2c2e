"""Catalogue integrity checks, implemented as queries because Parquet enforces no constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.editions import isbn_check_digit, is_valid_isbn
from shelfspark.functions.evaluation import prevent_filter_pushdown
from shelfspark.functions.text import format_key, plain
from shelfspark.operators.joins import skew_join, union_all
from shelfspark.schema import ENCYCLOPEDIA_SOURCE, TABLES, Table
from shelfspark.scratch import materialize


class InvalidIsbnError(ValueError):
    """Raised when an ISBN does not match the required pattern."""


def find_orphans(catalog: Catalog) -> DataFrame:
    """Return foreign key violations, one per stored row and missing parent."""

    def find_missing_parents(table: Table, parent: Table) -> DataFrame:
        orphans = skew_join(
            catalog[table.name], catalog[parent.name], parent.key, "left_anti"
        )
        return orphans.select(
            F.lit(table.name).alias("table_name"),
            format_key(table.key).alias("row_key"),
            F.lit(parent.name).alias("parent_table"),
            format_key(parent.key).alias("missing_key"),
        )

    return union_all(
        find_missing_parents(table, parent)
        for table in TABLES.values()
        for parent in table.parents
    )


def with_isbn_validity(editions: DataFrame) -> DataFrame:
    """Add a ``valid`` flag for ISBNs matching the required pattern, ignoring the checksum."""
    return editions.withColumn("valid", is_valid_isbn(F.col("isbn10")))


def require_valid_isbns(df: DataFrame) -> None:
    """Raise InvalidIsbnError unless every ``isbn10`` matches the required pattern.

    Runs as a separate action because Spark may optimise away a check in a column expression.
    """
    invalid_summary = df.filter(~is_valid_isbn(F.col("isbn10"))).agg(
        F.count("*"), F.min("isbn10")
    )
    count, example = invalid_summary.first()
    if count:
        raise InvalidIsbnError(
            f"{count} ISBNs are not nine digits and a digit or X: {example!r}"
        )


def find_invalid_check_digits(editions: DataFrame) -> DataFrame:
    """Return editions whose ISBN is well-formed but does not end in the ``expected`` check digit."""
    isbn = F.col("isbn10")
    return (
        editions.filter(is_valid_isbn(isbn))
        .withColumn(
            "digits", prevent_filter_pushdown(isbn.substr(1, 9).try_cast("int"))
        )
        .select("isbn10", "wid", isbn_check_digit(F.col("digits")).alias("expected"))
        .filter(~isbn.endswith(F.col("expected")))
    )


def find_rating_count_violations(catalog: Catalog) -> DataFrame:
    """Return works with zero or multiple rating rows, and their number of distinct ratings."""
    rating_stats = (
        catalog.ratings.groupBy("wid", "cnt", "avg_rating")
        .agg(F.count("*").alias("copies"), F.max("rid").alias("rid"))
        .groupBy("wid")
        .agg(
            F.sum("copies").alias("rating_rows"),
            F.count("*").alias("distinct_values"),
            F.max("rid").alias("latest_rid"),
        )
    )
    return (
        catalog.works.select("wid")
        .join(rating_stats, "wid", "left")
        .fillna(0, ["rating_rows", "distinct_values"])
        .filter(F.col("rating_rows") != 1)
    )


def duplicate_works(catalog: Catalog) -> DataFrame:
    """Return works sharing an author and title (ignoring case and spacing), with the id to keep."""
    normalized_titles = catalog.works.select(
        "wid", plain(F.col("title")).alias("plain_title")
    )
    links = skew_join(catalog.links, normalized_titles, "wid")
    group_keys = ["aid", "plain_title"]
    duplicate_groups = (
        links.groupBy(group_keys)
        .agg(F.count("*").alias("group_size"), F.min("wid").alias("keep_wid"))
        .filter(F.col("group_size") > 1)
    )
    duplicates = skew_join(links, duplicate_groups, group_keys)
    return duplicates.select("aid", "wid", "plain_title", "group_size", "keep_wid")


def join_bios_with_authors(catalog: Catalog) -> DataFrame:
    """Join non-empty biographies to their authors and flag whether the text contains ``name``."""
    bios = catalog.bios.filter(F.col("b_text") != "").join(catalog.authors, "aid")
    return bios.withColumn("names_author", F.lower("b_text").contains(F.lower("name")))


def find_suspect_bios(catalog: Catalog) -> DataFrame:
    """Return encyclopedia biographies that omit the author's name or are shared by multiple authors.

    Compares SHA-256 digests to avoid shuffling the full text.
    """
    bios = materialize(
        join_bios_with_authors(catalog)
        .filter(F.col("source") == ENCYCLOPEDIA_SOURCE)
        .select("aid", "names_author", F.sha2("b_text", 256).alias("digest"))
    )
    duplicate_counts = bios.groupBy("digest").agg(
        (F.count("*") - 1).alias("shared_with")
    )
    return (
        skew_join(
            bios, duplicate_counts.filter(F.col("shared_with") > 0), "digest", "left"
        )
        .filter(~F.col("names_author") | F.col("shared_with").isNotNull())
        .fillna({"shared_with": 0})
        .drop("digest")
    )
