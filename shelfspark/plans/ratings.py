"""Queries over stored and polled ratings.

A *poll* is a successful ratings response whose summary satisfies the table's constraints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.operators.ordering import collapse_runs
from shelfspark.operators.winners import last_by
from shelfspark.plans.documents import read_feed

POLL_ORDER = ["fetched_at", "fetch_seq"]
RATING_COLUMNS = ["cnt", "avg_rating"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rating with the highest rid for each work. Reloads can leave multiple rows."""
    return last_by(ratings, "wid", "rid")


def parse_rating_polls(responses: DataFrame) -> DataFrame:
    """Return (wid, cnt, avg_rating, fetched_at, fetch_seq) per poll. Supports streaming input."""
    valid_ratings = read_feed(responses, "ratings").filter("fit")
    return valid_ratings.select(
        F.col("request_key").alias("wid"), *RATING_COLUMNS, *POLL_ORDER
    )


def build_rating_history(responses: DataFrame) -> DataFrame:
    """Build each work's polled rating history as versioned validity intervals (SCD Type 2)."""
    return collapse_runs(
        parse_rating_polls(responses).distinct(), "wid", POLL_ORDER, RATING_COLUMNS
    )


def get_refreshed_ratings(catalog: Catalog, responses: DataFrame) -> DataFrame:
    """Return each stored work's latest polled rating, falling back to its current rating.

    Works with neither are omitted. ``rid`` comes from the current rating and is null when
    ``change`` is ``inserted``.
    """
    old = current_ratings(catalog.ratings).select(
        "wid", "rid", F.struct(RATING_COLUMNS).alias("old")
    )
    new = last_by(parse_rating_polls(responses), "wid", POLL_ORDER).select(
        "wid", F.struct(RATING_COLUMNS).alias("new")
    )
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return (
        catalog.works.select("wid")
        .join(old, "wid", "left")
        .join(new, "wid", "left")
        .withColumn("rating", F.coalesce("new", "old"))
        .filter(F.col("rating").isNotNull())
        .select("rid", "wid", "rating.*", change_type.alias("change"))
    )
