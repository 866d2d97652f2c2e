"""Streaming jobs that process all available data in the input folder and then stop.

Rerunning a job with the same ``out_dir`` resumes with the files added since its last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.profile import count_rows
from shelfspark.queries.outputs import open_output_store, prepare_store_for_load
from shelfspark.sources.folder import DataFolder
from shelfspark.streaming import catalog, responses


def stream_ingest_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest works from the load list stream and return the number of ISBNs added per work."""
    data = DataFolder(spark, data_dir)
    store = prepare_store_for_load(data, out_dir)
    job = catalog.ingest_catalog(store, data.stream("load_list"), data["responses"])
    return job.catch_up()[catalog.STREAMED_WORKS].drop("list_pos")


def stream_load_editions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new ISBNs into ``editions`` as edition lists arrive."""
    data = DataFolder(spark, data_dir)
    job = catalog.load_editions(
        open_output_store(data, out_dir, ["editions"]), data.stream("responses")
    )
    return job.catch_up().editions


def stream_cascade_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply cascading deletes from the edit stream and count remaining and deleted rows."""
    data = DataFolder(spark, data_dir)
    job = catalog.cascade_delete(
        open_output_store(data, out_dir), data.stream("catalog_edits")
    )
    counts = count_rows(
        "table_name", rows_left=job.catch_up().tables(), stored=data.tables()
    )
    return counts.withColumn("rows_removed", F.col("stored") - F.col("rows_left")).drop(
        "stored"
    )


def stream_first_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the response stream, keeping the first valid response per request."""
    data = DataFolder(spark, data_dir)
    job = responses.first_documents(
        open_output_store(data, out_dir, []), data.stream("responses")
    )
    return job.catch_up()[responses.DOCUMENTS]


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest rating per work as polled ratings arrive."""
    data = DataFolder(spark, data_dir)
    job = responses.latest_ratings(
        open_output_store(data, out_dir, []), data.stream("responses")
    )
    return job.catch_up()[responses.LATEST_RATINGS].drop("fetch_seq")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count valid, invalid, throttled and failed responses per feed and hour as they arrive."""
    data = DataFolder(spark, data_dir)
    job = responses.fetch_health(
        open_output_store(data, out_dir, []), data.stream("responses")
    )
    return job.catch_up()[responses.FETCH_HEALTH]


def stream_ready_works(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report when all three documents required to load each work have arrived, in any order."""
    data = DataFolder(spark, data_dir)
    job = responses.ready_works(
        open_output_store(data, out_dir, []), data.stream("responses")
    )
    return responses.get_work_readiness(job.catch_up())
