"""Streaming jobs that derive documents, latest ratings, fetch health and readiness from responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import truncate_to_utc_hour
from shelfspark.functions.json_text import read_json
from shelfspark.operators.joins import skew_join
from shelfspark.operators.winners import deduplicate_new_rows
from shelfspark.plans.documents import (
    FEEDS,
    REQUEST_KEY_COLUMNS,
    filter_valid_responses,
    is_good,
)
from shelfspark.plans.ratings import POLL_ORDER, parse_rating_polls
from shelfspark.sources.store import Snapshot, Store, Transaction
from shelfspark.streaming.job import StreamJob

DOCUMENTS = "documents"
LATEST_RATINGS = "latest_ratings"
FETCH_HEALTH = "fetch_health"
COUNTED_RESPONSES = "counted_responses"
READINESS = "readiness"

_RESPONSE_CATEGORIES = ("good", "bad_body", "throttled", "failed")


def first_documents(store: Store, responses_df: DataFrame) -> StreamJob:
    """Store each request's valid response with the lowest fetch_seq in ``DOCUMENTS``."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.offer(DOCUMENTS, batch_df, REQUEST_KEY_COLUMNS, "fetch_seq")

    return StreamJob(
        "first_documents", store, filter_valid_responses(responses_df), process_batch
    )


def latest_ratings(store: Store, responses_df: DataFrame) -> StreamJob:
    """Store the latest rating poll for each work in ``LATEST_RATINGS``."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.offer(LATEST_RATINGS, batch_df, "wid", POLL_ORDER, latest=True)

    return StreamJob(
        "latest_ratings", store, parse_rating_polls(responses_df), process_batch
    )


def fetch_health(store: Store, responses_df: DataFrame) -> StreamJob:
    """Count valid, malformed, throttled and failed responses per feed and hour in ``FETCH_HEALTH``.

    ``COUNTED_RESPONSES`` stores one narrow row per counted response to deduplicate redeliveries.
    """
    group_key = ["feed", "hour_start"]
    status = F.col("status")
    category = (
        F.when(is_good(), "good")
        .when(status == 200, "bad_body")
        .when(status == 429, "throttled")
        .otherwise("failed")
    )
    classified_df = responses_df.select(
        "fetch_seq",
        "feed",
        truncate_to_utc_hour(F.col("fetched_at")).alias("hour_start"),
        category.alias("verdict"),
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # Responses arrive roughly in order, so this lower bound lets the scan skip most old files.
        is_recent = F.col("fetch_seq") >= batch_df.agg(F.min("fetch_seq")).first()[0]
        counted_df = transaction.base.get(COUNTED_RESPONSES, like=batch_df).filter(
            is_recent
        )
        transaction.append(
            COUNTED_RESPONSES, deduplicate_new_rows(batch_df, counted_df, "fetch_seq")
        )
        new_df = transaction.preview().written(COUNTED_RESPONSES)
        counts_df = new_df.groupBy(group_key).agg(
            *[
                F.count_if(F.col("verdict") == name).alias(f"{name}_count")
                for name in _RESPONSE_CATEGORIES
            ]
        )
        existing_df = transaction.base.get(FETCH_HEALTH, like=counts_df)
        sums = [
            F.sum(f"{name}_count").alias(f"{name}_count")
            for name in _RESPONSE_CATEGORIES
        ]
        transaction.replace(
            FETCH_HEALTH,
            existing_df.unionByName(counts_df).groupBy(group_key).agg(*sums),
        )

    return StreamJob("fetch_health", store, classified_df, process_batch)


def ready_works(store: Store, responses_df: DataFrame) -> StreamJob:
    """Track the arrival of each work's works, ratings and editions documents in ``READINESS``.

    Use ``get_work_readiness`` to summarize that table as one row per work.
    """
    feed, works_feed = F.col("feed"), FEEDS["works"]
    body_wid = works_feed.columns(read_json(F.col("body"), works_feed.body_schema))[
        "wid"
    ]
    arrivals_df = (
        filter_valid_responses(responses_df, "works", "ratings", "editions")
        .withColumn(
            "wid", F.when(feed == "works", body_wid).otherwise(F.col("request_key"))
        )
        .drop("body")
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.offer(READINESS, batch_df, REQUEST_KEY_COLUMNS, "fetch_seq")

    return StreamJob("ready_works", store, arrivals_df, process_batch)


def get_work_readiness(snapshot: Snapshot) -> DataFrame:
    """Return whether each fetched work has ratings and editions, and when it became ready."""
    arrivals_df = snapshot[READINESS]
    feed = F.col("feed")
    child_feeds = ("ratings", "editions")
    fetch_times = [
        F.max(F.when(feed == name, F.col("fetched_at"))).alias(name)
        for name in child_feeds
    ]
    fetch_times_df = (
        arrivals_df.filter(feed.isin(*child_feeds)).groupBy("wid").agg(*fetch_times)
    )
    has_rating, has_editions = map(F.isnotnull, child_feeds)
    return skew_join(
        arrivals_df.filter(feed == "works"), fetch_times_df, "wid", "left"
    ).select(
        "request_key",
        "wid",
        has_rating.alias("has_rating"),
        has_editions.alias("has_editions"),
        F.when(has_rating & has_editions, F.greatest("fetched_at", *child_feeds)).alias(
            "ready_at"
        ),
    )
