"""Streaming results match batch results regardless of arrival order, batch size or restarts."""

import os
import shutil
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from shelfspark import DataFolder, Store
from shelfspark.queries import streams, streams_sql
from shelfspark.streaming import catalog, responses
from tests.helpers import (
    assert_same_catalog,
    assert_same_rows,
    connect_duckdb,
    append_parquet_file,
    get_reference_sql,
    write_data_folder,
)
from tests.one_at_a_time import SequentialCatalog


def run_in_three_batches(
    spark, job, input_tables: dict, stream_table: str, rows: list, tmp_path
):
    """Write the rows as three files, running the job as a new streaming query after each one."""
    data_dir = tmp_path / "data"
    store_dir = str(tmp_path / "store")
    for name in input_tables.keys() - {stream_table}:
        append_parquet_file(data_dir, name, input_tables[name])
    batch_size, stored_files = len(rows) // 3, set()
    for batch in (
        rows[:batch_size],
        rows[batch_size : 2 * batch_size],
        rows[2 * batch_size :],
    ):
        append_parquet_file(data_dir, stream_table, batch)
        result_df = job(spark, str(data_dir), out_dir=store_dir)
        assert_same_rows(
            result_df,
            connect_duckdb(str(data_dir)).execute(get_reference_sql(job)).fetchall(),
        )

        # Batches must not rewrite existing files, except in the small table of hourly counts.
        snapshot, previous_files = Store(spark, store_dir).latest(), stored_files
        table_names = set(snapshot.table_names) - {responses.FETCH_HEALTH}
        stored_files = {
            path for name in table_names for path in snapshot[name].inputFiles()
        }
        assert previous_files <= stored_files
    return snapshot


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_first_documents,
        streams.stream_latest_ratings,
        streams.stream_fetch_health,
        streams.stream_ready_works,
        streams.stream_load_editions,
    ],
)
def test_handles_late_and_duplicate_responses(spark, messy, tmp_path, job):
    run_in_three_batches(spark, job, messy, "responses", messy["responses"], tmp_path)


def test_streaming_ingest_matches_sequential_load(spark, messy, tmp_path):
    sorted_rows = sorted(messy["load_list"])
    job = streams.stream_ingest_catalog
    actual = run_in_three_batches(spark, job, messy, "load_list", sorted_rows, tmp_path)
    expected = SequentialCatalog(messy)
    expected.load(messy["load_list"], messy["responses"])
    assert_same_catalog(actual, expected.tables)


def test_streaming_deletes_match_sequential_replay(spark, messy, tmp_path):
    edits = messy["catalog_edits"]
    job = streams.stream_cascade_delete
    actual = run_in_three_batches(spark, job, messy, "catalog_edits", edits, tmp_path)
    expected = SequentialCatalog(messy)
    expected.replay([edit for edit in edits if edit[2] == "delete"])
    assert_same_catalog(actual, expected.tables)


def test_batch_commits_are_atomic_and_idempotent(spark, messy_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    stream_df = DataFolder(spark, messy_dir).stream("responses", files_per_batch=1)
    job = responses.fetch_health(store, stream_df)

    def fail_in_second_batch(transaction, batch_df):
        job.apply(transaction, batch_df)
        if transaction.base.version == 1:
            raise OSError("stopped before the commit")

    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        replace(job, apply=fail_in_second_batch).catch_up()
    assert store.latest().version == 1

    snapshot = job.catch_up()
    expected = (
        connect_duckdb(messy_dir).execute(streams_sql.STREAM_FETCH_HEALTH).fetchall()
    )
    assert_same_rows(snapshot[responses.FETCH_HEALTH], expected)

    job.commit_batch(snapshot[responses.COUNTED_RESPONSES], batch_id=1)
    assert job.catch_up().version == snapshot.version == 2


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "responses.parquet").mkdir()
    assert streams.stream_ready_works(spark, str(tmp_path)).collect() == []


def test_resuming_copied_store_without_checkpoint_raises(spark, messy_dir, tmp_path):
    streams.stream_latest_ratings(spark, messy_dir, out_dir=str(tmp_path / "store"))
    shutil.copytree(
        tmp_path / "store", tmp_path / "copy", ignore=shutil.ignore_patterns("streams")
    )
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        streams.stream_latest_ratings(spark, messy_dir, out_dir=str(tmp_path / "copy"))


def test_ingest_rejects_out_of_order_load_list_files(spark, messy, tmp_path):
    data = DataFolder(
        spark, write_data_folder(tmp_path / "data", {"responses": messy["responses"]})
    )
    for mtime, entry in enumerate([(2, "later"), (1, "earlier")], 1):
        append_parquet_file(tmp_path, "load_list", [entry])
        os.utime(max((tmp_path / "load_list.parquet").iterdir()), (mtime, mtime))
    load_list_df = DataFolder(spark, str(tmp_path)).stream(
        "load_list", files_per_batch=1
    )
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(StreamingQueryException, match="position 1 arrived after 2"):
        catalog.ingest_catalog(store, load_list_df, data["responses"]).catch_up()
    assert store.latest().version == 1


def test_stream_compacts_store_periodically(spark, messy, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", {"responses": messy["responses"]}, files=4
    )
    stream_df = DataFolder(spark, data_dir).stream("responses", files_per_batch=1)
    job = responses.first_documents(Store(spark, str(tmp_path / "store")), stream_df)
    documents_df = replace(job, compact_every=2).catch_up()[responses.DOCUMENTS]
    assert len(documents_df.inputFiles()) == 2
    expected = (
        connect_duckdb(data_dir).execute(streams_sql.STREAM_FIRST_DOCUMENTS).fetchall()
    )
    assert_same_rows(documents_df, expected)
