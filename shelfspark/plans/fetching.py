"""Queries over raw API responses: pending fetches, ISBN conflicts, stale works and redirects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.catalog import Catalog
from shelfspark.functions.editions import PLACEHOLDER_ISBN
from shelfspark.functions.text import null_if_empty
from shelfspark.operators.graph import connected_components, resolve_pointers
from shelfspark.operators.joins import semi_join, union_all
from shelfspark.operators.winners import last_by
from shelfspark.plans.documents import (
    REQUEST_KEY_COLUMNS,
    Documents,
    encyclopedia_bios,
    isbn_candidates,
    read_documents,
    read_feed,
)
from shelfspark.schema import ENCYCLOPEDIA_SOURCE
from shelfspark.scratch import materialize


def pending_fetches(load_list: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests required by a load that have no document and never returned a 404.

    The load list determines the work requests; dependent requests come from fetched documents.
    """
    documents = Documents(responses)
    keys_by_feed = {"works": load_list.select("wid")}

    def get_fetched_documents(feed: str) -> DataFrame:
        return semi_join(
            documents[feed], keys_by_feed[feed].toDF("request_key"), "request_key"
        )

    works = materialize(get_fetched_documents("works").select("wid", "aids"))
    keys_by_feed["ratings"] = keys_by_feed["editions"] = works.select("wid")
    keys_by_feed["authors"] = works.select(F.explode("aids"))
    keys_by_feed["search"] = get_fetched_documents("authors").select(
        null_if_empty(F.col("name"))
    )
    keys_by_feed["extracts"] = get_fetched_documents("search").select("page_title")
    required = union_all(
        df.select(F.lit(feed), "*").toDF(*REQUEST_KEY_COLUMNS)
        for feed, df in keys_by_feed.items()
    )
    attempt_stats = (
        responses.select(*REQUEST_KEY_COLUMNS, "fetch_seq", "status")
        .distinct()
        .groupBy(REQUEST_KEY_COLUMNS)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("status", "fetch_seq").alias("last_status"),
            F.max(F.col("status") == 404).alias("gone"),
        )
    )
    return (
        documents.misses(required.dropna().distinct())
        .join(attempt_stats, REQUEST_KEY_COLUMNS, "left")
        .fillna({"attempts": 0, "gone": False})
        .filter("not gone")
        .select(*REQUEST_KEY_COLUMNS, "attempts", "last_status")
    )


def backfill_bios(catalog: Catalog, responses: DataFrame) -> DataFrame:
    """Return encyclopedia biographies for stored authors who do not have one yet."""
    existing_bios = catalog.bios.filter(F.col("source") == ENCYCLOPEDIA_SOURCE)
    authors_without_bio = catalog.authors.join(existing_bios, "aid", "left_anti")
    return encyclopedia_bios(
        authors_without_bio, Documents(responses, ["search", "extracts"])
    )


def get_isbn_claims(editions: DataFrame, responses: DataFrame) -> DataFrame:
    """Return (isbn10, wid, fetch_seq) for each fetched or stored claim to a fetched ISBN.

    Stored claims have a null ``fetch_seq``. ISBNs that appear in no document are skipped: they map
    only to their stored work, so they cannot conflict.
    """
    candidates = isbn_candidates(read_documents(responses, "editions")).filter(
        F.isnotnull("isbn10")
    )
    fetched = materialize(
        candidates.select("isbn10", F.col("request_key").alias("wid"), "fetch_seq")
    )
    return union_all(
        [fetched, semi_join(editions.select("isbn10", "wid"), fetched, "isbn10")]
    )


def find_isbn_claim_conflicts(editions: DataFrame, responses: DataFrame) -> DataFrame:
    """Return ISBNs claimed by multiple works, with the stored and first fetched work ids."""
    grouped_claims = get_isbn_claims(editions, responses).groupBy("isbn10", "wid")
    return (
        grouped_claims.agg(
            F.min("fetch_seq").alias("first"),
            F.max(F.isnull("fetch_seq")).alias("stored"),
        )
        .groupBy("isbn10")
        .agg(
            F.count("*").alias("work_count"),
            F.max(F.when(F.col("stored"), F.col("wid"))).alias("stored_wid"),
            F.min_by("wid", "first").alias("first_fetched_wid"),
        )
        .filter(F.col("work_count") > 1)
    )


def cluster_works_by_isbn(editions: DataFrame, responses: DataFrame) -> DataFrame:
    """Group works into connected components linked by shared ISBNs."""
    claims = get_isbn_claims(editions, responses).filter(
        F.col("isbn10") != PLACEHOLDER_ISBN
    )
    clusters = connected_components(
        materialize(claims.select("isbn10", "wid")), "isbn10", "wid"
    )
    return clusters.toDF("wid", "cluster_wid", "cluster_size")


def find_stale_works(works: DataFrame, responses: DataFrame) -> DataFrame:
    """Return stored titles and dates that differ from non-null values in the latest valid response."""
    compared_columns = ("title", "first_publish_date")
    versions = read_feed(responses, "works").select(
        "wid", "fetch_seq", *compared_columns
    )
    latest = last_by(versions, "wid", "fetch_seq")
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            works[name].alias("stored_value"),
            latest[name].alias("fetched_value"),
        )
        for name in compared_columns
    ]
    fetched_value = F.col("fetched_value")
    return (
        works.join(latest, "wid")
        .select("wid", F.inline(F.array(comparisons)))
        .filter(
            fetched_value.isNotNull() & ~fetched_value.eqNullSafe(F.col("stored_value"))
        )
    )


def resolve_work_redirects(responses: DataFrame) -> DataFrame:
    """Resolve each requested work to its final id, or null if its redirects lead to a cycle."""
    works = materialize(read_documents(responses, "works").select("request_key", "wid"))
    is_redirected = (F.col("wid") != "") & (F.col("wid") != F.col("request_key"))
    redirected = resolve_pointers(works.filter(is_redirected).toDF("node", "target"))
    not_redirected = works.filter(~is_redirected).select(
        "request_key", "request_key", F.lit(0)
    )
    resolved = redirected.union(not_redirected).toDF("request_key", "final_wid", "hops")
    return resolved.withColumn("hops", F.col("hops").cast("int"))
