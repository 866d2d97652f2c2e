"""Jobs that parse raw feed responses and detect missing or conflicting data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.plans import fetching, ratings
from shelfspark.plans.documents import (
    isbn_candidates,
    read_documents,
    find_invalid_responses,
)
from shelfspark.plans.ingest import deduplicate_load_list
from shelfspark.queries.outputs import resolve_output_folder
from shelfspark.sources.folder import DataFolder
from shelfspark.workflows.reporting import save


def _documents(spark: SparkSession, data_dir: str, feed: str, key: str) -> DataFrame:
    documents = read_documents(DataFolder(spark, data_dir)["responses"], feed)
    return documents.drop("fetch_seq", "fetched_at").withColumnRenamed(
        "request_key", key
    )


def read_work_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse work documents into typed, unvalidated rows and quarantine invalid responses."""
    data = DataFolder(spark, data_dir)
    save(
        find_invalid_responses(data["responses"], "works"),
        resolve_output_folder(data, out_dir),
    )
    return read_documents(data["responses"], "works").drop("fetched_at")


def listed_work_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unvalidated author credits of works in the load list, with their load order."""
    load_list = deduplicate_load_list(DataFolder(spark, data_dir)["load_list"])
    works = load_list.join(
        _documents(spark, data_dir, "works", "listed_wid"), "listed_wid"
    )
    credit = F.posexplode("aids").alias("credit_pos", "aid")
    return works.select("list_pos", "listed_wid", "wid", credit)


def read_author_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each author document's name and biography, which may be a JSON string or object."""
    return _documents(spark, data_dir, "authors", "aid")


def read_rating_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's first fetched vote count and average, and whether they fit the schema."""
    return _documents(spark, data_dir, "ratings", "wid")


def first_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first encyclopedia search result per author name, as used by a load."""
    return _documents(spark, data_dir, "search", "name")


def first_page_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the introduction of each fetched encyclopedia page, with whitespace trimmed."""
    return _documents(spark, data_dir, "extracts", "page_title")


def explode_edition_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode edition lists into one row per ISBN candidate, cleaned and classified by format."""
    return isbn_candidates(_documents(spark, data_dir, "editions", "wid"))


def backfill_bios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encyclopedia biographies for stored authors who are missing one."""
    data = DataFolder(spark, data_dir)
    return fetching.backfill_bios(data, data["responses"])


def pending_fetches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the requests that are still needed to finish a load."""
    data = DataFolder(spark, data_dir)
    pending = fetching.pending_fetches(data["load_list"], data["responses"])
    return save(pending, resolve_output_folder(data, out_dir))


def isbn_claim_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ISBNs claimed by multiple works. A load resolves these conflicts silently."""
    data = DataFolder(spark, data_dir)
    return fetching.find_isbn_claim_conflicts(data.editions, data["responses"])


def stale_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff stored works against their latest fetched version. Loads never apply these changes."""
    data = DataFolder(spark, data_dir)
    return fetching.find_stale_works(data.works, data["responses"])


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's polled rating history as validity intervals (SCD Type 2)."""
    return ratings.build_rating_history(DataFolder(spark, data_dir)["responses"])
