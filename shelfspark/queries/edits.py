"""Jobs that apply the edit log or new rating polls to the stored catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.queries.outputs import open_output_store
from shelfspark.sources.folder import DataFolder
from shelfspark.workflows import editing


def cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the requested rows, cascade to dependent rows and return the deleted keys."""
    data = DataFolder(spark, data_dir)
    return editing.cascade_delete(
        open_output_store(data, out_dir), data["catalog_edits"]
    )


def insert_ignore_works(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the first valid insert per new key, leaving existing rows as is. Return all works."""
    data = DataFolder(spark, data_dir)
    return editing.insert_works(
        open_output_store(data, out_dir, ["works"]), data["catalog_edits"]
    ).works


def upsert_editions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert editions, enforcing ISBN and foreign key constraints, and return the updated table."""
    data = DataFolder(spark, data_dir)
    store = open_output_store(data, out_dir, ["works", "editions"])
    return editing.upsert_editions(store, data["catalog_edits"]).editions


def append_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the requested ratings with defaults and new IDs, and return the updated table."""
    data = DataFolder(spark, data_dir)
    store = open_output_store(data, out_dir, ["works", "ratings"])
    return editing.append_ratings(store, data["catalog_edits"]).ratings


def replay_edits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the full edit log in order across all tables and return each edit's outcome."""
    data = DataFolder(spark, data_dir)
    replayed = editing.replay_edits(
        open_output_store(data, out_dir), data["catalog_edits"]
    )
    return replayed[editing.OUTCOMES]


def refresh_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a single rating per work from its latest poll and return each row's change type."""
    data = DataFolder(spark, data_dir)
    store = open_output_store(data, out_dir, ["works", "ratings"])
    return editing.refresh_ratings(store, data["responses"])[
        editing.RATING_CHANGES
    ].drop("rid")
