"""Test store commits, isolation and file handling, and the shared scratch folder."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from shelfspark import DataFolder, Store
from shelfspark.schema import TABLES
from shelfspark.scratch import discard, materialize, get_shared_folder, temporary_tables
from shelfspark.workflows.publishing import compact, publish
from tests.helpers import (
    assert_same_catalog,
    assert_same_rows,
    make_df,
    append_parquet_file,
    table,
)


def get_input_paths(df) -> set[Path]:
    return {Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()}


def test_unwritten_table_is_empty_with_declared_schema(spark, tmp_path):
    snapshot = Store(spark, str(tmp_path / "new")).latest()
    for name, table_def in TABLES.items():
        assert snapshot[name].dtypes == [
            (field.name, field.sql_type) for field in table_def.fields
        ]
        assert snapshot[name].isEmpty()


def test_commits_are_atomic_and_old_versions_remain_readable(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    transaction = store.begin()
    transaction.append("authors", table(spark, "authors", [("A1", "Ada")]))
    transaction.append("works", table(spark, "works", [("W1", "Ash", None)]))
    assert store.latest().authors.isEmpty() and store.latest().works.isEmpty()
    transaction.commit()

    transaction = store.begin()
    transaction.replace("authors", table(spark, "authors", [("A2", "Bo")]))
    transaction.commit()
    assert_same_rows(store.latest().authors, [("A2", "Bo")])
    assert_same_rows(store.latest().works, [("W1", "Ash", None)])
    assert_same_rows(store.at(1).authors, [("A1", "Ada")])


def test_stale_transaction_fails_after_concurrent_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    stale_transaction = store.begin()
    concurrent_transaction = store.begin()
    concurrent_transaction.properties["writer"] = "fast"
    concurrent_transaction.commit()
    with pytest.raises(FileExistsError):
        stale_transaction.commit()
    assert store.latest().properties == {"writer": "fast"}


def test_append_defaults_missing_columns_and_preserves_explicit_nulls(spark, tmp_path):
    transaction = Store(spark, str(tmp_path)).begin()
    transaction.append("ratings", make_df(spark, "wid string, rid int", [("W1", 1)]))
    transaction.append(
        "ratings", make_df(spark, "rid int, wid string, cnt int", [(2, "W1", None)])
    )
    assert_same_rows(
        transaction.commit().ratings, [(1, "W1", 0, None), (2, "W1", None, None)]
    )


def test_delete_does_not_rewrite_data_files(spark, messy, messy_store):
    original_paths = get_input_paths(messy_store.latest().editions)
    remaining_rows = list(messy["editions"])
    for deleted_row in messy["editions"][0:4:2]:
        transaction = messy_store.begin()
        transaction.delete(
            "editions", make_df(spark, "isbn10 string", [deleted_row[:1], ("unknown",)])
        )
        remaining_rows.remove(deleted_row)
        editions_df = transaction.commit().editions
        assert_same_rows(editions_df, remaining_rows)
        assert original_paths <= get_input_paths(editions_df)
    assert all(path.exists() for path in original_paths)


def test_repeated_upserts_keep_latest_row_per_key(spark, tmp_path):
    transaction = Store(spark, str(tmp_path)).begin()
    for i in range(20):
        author_df = table(spark, "authors", [(f"A{i % 3}", str(i))])
        transaction.upsert("authors", author_df, ["aid"])
    snapshot = transaction.commit()
    assert_same_rows(snapshot.authors, [("A0", "18"), ("A1", "19"), ("A2", "17")])
    assert len(snapshot.authors.inputFiles()) < 20


def test_new_input_file_does_not_affect_committed_snapshot(spark, tmp_path):
    data_dir = tmp_path / "my data+é"
    append_parquet_file(data_dir, "works", [("W1", "Ash", None)])
    store = Store(spark, str(tmp_path / "store"))
    store.start_from(DataFolder(spark, str(data_dir)), ["works"])
    append_parquet_file(data_dir, "works", [("W1", "Ash again", None)])
    assert_same_rows(store.latest().works, [("W1", "Ash", None)])


def test_published_store_is_sorted_by_lookup_key_and_relocatable(
    spark, messy, messy_dir, tmp_path, many_partitions
):
    published = publish(
        Store(spark, str(tmp_path / "first")), DataFolder(spark, messy_dir)
    )
    for name, column in {
        "works": "title",
        "work_authors": "wid",
        "bios": "aid",
    }.items():
        files = sorted(get_input_paths(published[name]))
        values = [
            value for path in files for value in pq.read_table(path)[column].to_pylist()
        ]
        assert len(files) > 1 and values == sorted(values)
    assert (
        not spark.table("admin_view").isEmpty()
        and not spark.table("user_view").isEmpty()
    )

    copy = Store(
        spark, str(shutil.copytree(tmp_path / "first", tmp_path / "second"))
    ).latest()
    assert all(
        path.is_relative_to(tmp_path / "second") for path in get_input_paths(copy.works)
    )
    assert_same_catalog(copy, messy)


def test_compaction_preserves_rows_and_reduces_file_count(messy, messy_store):
    compacted = compact(messy_store)
    assert_same_catalog(compacted, messy)
    assert {len(df.inputFiles()) for df in compacted.tables().values()} == {1}


def test_cleanup_removes_only_tables_created_in_scope(spark):
    retained_paths = get_input_paths(materialize(spark.range(3)))
    with temporary_tables(spark):
        temp_paths = get_input_paths(materialize(spark.range(3)))
    assert all(
        path.is_relative_to(get_shared_folder(spark))
        for path in retained_paths | temp_paths
    )
    assert all(path.exists() for path in retained_paths) and not any(
        path.exists() for path in temp_paths
    )


def test_temporary_tables_can_outlive_scope_or_be_discarded_early(spark):
    with temporary_tables(spark):
        with temporary_tables(spark) as keep:
            intermediate_df = materialize(spark.range(3))
            result_df = keep(materialize(spark.range(3)))
            discard(intermediate_df)
            assert not any(path.exists() for path in get_input_paths(intermediate_df))
        assert result_df.count() == 3
    assert not any(path.exists() for path in get_input_paths(result_df))
    with pytest.raises(KeyError):
        discard(spark.range(3))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
