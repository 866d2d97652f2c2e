"""Ingestion jobs for the load list: full, initial, resumed and single-table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.joins import union_all
from shelfspark.operators.profile import count_rows, rows_as_text
from shelfspark.plans.ingest import RatingMode
from shelfspark.plans.summaries import union_format_tables
from shelfspark.plans.views import define_views
from shelfspark.queries.outputs import resolve_output_folder, prepare_store_for_load
from shelfspark.schema import TABLES
from shelfspark.scratch import temporary_tables
from shelfspark.sources.folder import DataFolder
from shelfspark.sources.store import Snapshot, Store
from shelfspark.workflows.loading import REJECTS, REPORT, BatchedLoad, load, retry
from shelfspark.workflows.publishing import create_catalog


def ingest_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the listed works into all eight tables and return the outcome for each work."""
    data = DataFolder(spark, data_dir)
    return load(
        prepare_store_for_load(data, out_dir), data["load_list"], data["responses"]
    ).written(REPORT)


def ingest_first_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an empty catalogue, run the initial load and return ``admin_view``."""
    data = DataFolder(spark, data_dir)
    store = Store(spark, resolve_output_folder(data, out_dir))
    create_catalog(store)
    define_views(load(store, data["load_list"], data["responses"]))
    return spark.table("admin_view")


def ingest_resume(
    spark: SparkSession, data_dir: str, batches: int = 2, out_dir: str | None = None
) -> DataFrame:
    """Interrupt and resume a batched load, and return row counts before and after the load.

    The first run commits one batch, then simulates a failure by writing only ``works`` for the
    next batch without committing. The second run recovers using only the store's persisted state.
    """
    data = DataFolder(spark, data_dir)
    store = prepare_store_for_load(data, out_dir)

    def create_batched_load() -> BatchedLoad:
        return BatchedLoad(
            store, data["load_list"], data["responses"], name="load_list"
        )

    with temporary_tables(spark):
        interrupted_load = create_batched_load()
        batch_ends = interrupted_load.batch_ends(batches)
        if len(batch_ends) > 1:
            interrupted_load.write_batch(batch_ends[0]).commit()
            interrupted_load.write_batch(batch_ends[1], outputs=["works"])
        final_snapshot = create_batched_load().finish(max(batches - 1, 1))
    return count_rows(
        "table_name", rows_before=data.tables(), rows_after=final_snapshot.tables()
    )


def ingest_retry(
    spark: SparkSession, data_dir: str, late_every: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Run a load, retry it with late-arriving responses, and return the rows each run inserted.

    The first run excludes responses whose fetch_seq is divisible by ``late_every``; the second
    includes all responses. Rows are returned as text, without their generated ids.
    """
    data = DataFolder(spark, data_dir)
    store = prepare_store_for_load(data, out_dir)
    on_time_df = data["responses"].filter(F.col("fetch_seq") % late_every != 0)
    runs = [
        retry(store, data["load_list"], df) for df in (on_time_df, data["responses"])
    ]
    inserted = [
        {name: run.written(name).drop("rid", "bid") for name in TABLES} for run in runs
    ]
    return union_all(
        rows_as_text(tables).select(F.lit(run_number).alias("run"), "*")
        for run_number, tables in enumerate(inserted, 1)
    )


def _load_selected_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    *outputs: str,
    rating_mode: RatingMode = RatingMode.APPEND,
) -> Snapshot:
    data = DataFolder(spark, data_dir)
    store = prepare_store_for_load(
        data, out_dir, [name for name in outputs if name in TABLES]
    )
    return load(store, data["load_list"], data["responses"], outputs, rating_mode)


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the records rejected by a load, with the stage and reason for each."""
    return _load_selected_outputs(spark, data_dir, out_dir, REJECTS).written(REJECTS)


def load_works(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return ``works``, keeping the first record written for each id."""
    return _load_selected_outputs(spark, data_dir, out_dir, "works").works


def load_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return ``authors``, inserting credited authors whose documents were fetched."""
    return _load_selected_outputs(spark, data_dir, out_dir, "authors").authors


def load_work_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return the deduplicated work-author links."""
    return _load_selected_outputs(spark, data_dir, out_dir, "work_authors").work_authors


def load_bios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return ``bios``, inserting up to two per author with increasing ids."""
    return _load_selected_outputs(spark, data_dir, out_dir, "bios").bios


def load_ratings(
    spark: SparkSession,
    data_dir: str,
    mode: RatingMode = RatingMode.APPEND,
    out_dir: str | None = None,
) -> DataFrame:
    """Load and return ``ratings``. The ``keep_first`` mode skips works that already have one."""
    return _load_selected_outputs(
        spark, data_dir, out_dir, "ratings", rating_mode=mode
    ).ratings


def load_editions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and return ``editions``, assigning each ISBN to the first work that lists it."""
    return _load_selected_outputs(spark, data_dir, out_dir, "editions").editions


def load_formats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each format into the digital or physical table and return the union of both."""
    snapshot = _load_selected_outputs(
        spark, data_dir, out_dir, "digital_editions", "physical_editions"
    )
    return union_format_tables(snapshot)
