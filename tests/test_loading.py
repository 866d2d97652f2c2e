"""Test full and batched loads against a sequential reference that loads one work at a time."""

import pytest

from shelfspark import DataFolder, Store
from shelfspark.plans.documents import filter_responses_for_load
from shelfspark.plans.ingest import RatingMode
from shelfspark.plans.integrity import find_orphans
from shelfspark.queries.loading import ingest_retry
from shelfspark.queries.loading_sql import INGEST_REJECTS
from shelfspark.schema import BIOS, RATINGS, TABLES
from shelfspark.workflows.loading import (
    REJECTS,
    REPORT,
    BatchedLoad,
    ListOrderError,
    load,
    retry,
)
from shelfspark.workflows.publishing import create_catalog
from tests.helpers import (
    assert_same_catalog,
    assert_same_rows,
    connect_duckdb,
    table,
    write_data_folder,
)
from tests.messy_data import generate_messy_tables
from tests.one_at_a_time import SequentialCatalog


@pytest.fixture
def inputs(spark, messy_dir):
    data = DataFolder(spark, messy_dir)
    return data["load_list"], data["responses"]


def assert_matches_sequential_load(snapshot, tables: dict, stored: dict) -> None:
    expected = SequentialCatalog(stored)
    outcomes = expected.load(tables["load_list"], tables["responses"])
    assert_same_rows(snapshot[REPORT].select("listed_wid", "outcome"), outcomes.items())
    assert_same_catalog(snapshot, expected.tables)
    assert snapshot.last_id(RATINGS) == expected.last_rid
    assert snapshot.last_id(BIOS) == expected.last_bid


@pytest.mark.parametrize("seed", [2, 3])
def test_load_matches_sequential_reference(spark, tmp_path, many_partitions, seed):
    tables = generate_messy_tables(seed)
    data = DataFolder(spark, write_data_folder(tmp_path / "data", tables))
    store = Store(spark, str(tmp_path / "store")).start_from(data)
    assert_matches_sequential_load(
        load(store, data["load_list"], data["responses"]), tables, stored=tables
    )


def test_initial_load_satisfies_constraints_and_reload_is_idempotent(
    spark, messy, inputs, tmp_path
):
    store = Store(spark, str(tmp_path))
    assert create_catalog(store).table_names == list(TABLES)
    snapshot = load(store, *inputs)
    assert_matches_sequential_load(snapshot, messy, stored={})
    assert find_orphans(snapshot).isEmpty()
    assert_same_catalog(
        load(store, *inputs, rating_mode=RatingMode.KEEP_FIRST), snapshot.tables()
    )


def test_short_load_list_prunes_unneeded_responses(spark, messy, messy_store, inputs):
    entries = sorted(messy["load_list"])[:15]
    load_list_df = table(spark, "load_list", entries)
    filtered_df = filter_responses_for_load(load_list_df, inputs[1])
    assert filtered_df.count() < len(messy["responses"]) / 2
    assert_matches_sequential_load(
        load(messy_store, load_list_df, filtered_df),
        {**messy, "load_list": entries},
        messy,
    )


def test_keep_first_mode_skips_already_rated_works(messy_store, inputs):
    rated_wids = {row.wid for row in messy_store.latest().ratings.collect()}
    keep_first_df = load(
        messy_store, *inputs, ["ratings"], RatingMode.KEEP_FIRST
    ).written("ratings")
    appended_df = load(messy_store, *inputs, ["ratings"]).written("ratings")
    incoming_wids = {row.wid for row in appended_df.collect()}
    assert incoming_wids & rated_wids
    assert sorted(row.wid for row in keep_first_df.collect()) == sorted(
        incoming_wids - rated_wids
    )


def test_interrupted_load_exposes_only_committed_batches_and_resumes(
    messy, messy_dir, messy_store, inputs
):
    interrupted_load = BatchedLoad(messy_store, *inputs, name="nightly")
    first_end, second_end, _ = interrupted_load.batch_ends(3)
    interrupted_load.write_batch(first_end).commit()
    interrupted_load.write_batch(second_end)
    committed = [entry for entry in messy["load_list"] if entry[0] <= first_end]
    assert_matches_sequential_load(
        messy_store.latest(), {**messy, "load_list": committed}, stored=messy
    )

    final_snapshot = BatchedLoad(messy_store, *inputs, name="nightly").finish(batches=2)
    assert_matches_sequential_load(final_snapshot, messy, stored=messy)
    assert_same_rows(
        final_snapshot[REJECTS],
        connect_duckdb(messy_dir).execute(INGEST_REJECTS).fetchall(),
    )

    rerun_snapshot = BatchedLoad(messy_store, *inputs, name="nightly").finish(batches=2)
    assert rerun_snapshot.version == final_snapshot.version


def test_resume_rejects_different_list_with_same_load_name(
    spark, messy, messy_store, inputs
):
    entries = sorted(messy["load_list"])
    responses_df = inputs[1]

    def make_load(load_entries: list[tuple]) -> BatchedLoad:
        return BatchedLoad(
            messy_store,
            table(spark, "load_list", load_entries),
            responses_df,
            "nightly",
        )

    make_load(entries[:10]).write_batch(entries[9][0], outputs=["works"]).commit()
    with pytest.raises(ListOrderError, match="nightly"):
        make_load([(entries[0][0], "another id"), *entries[1:]])
    assert make_load(entries).batch_ends(1)


def test_retry_loads_late_responses_without_duplicating_ratings(
    messy, messy_dir, messy_store, inputs
):
    load_list_df, responses_df = inputs
    expected = SequentialCatalog(messy)
    expected.load(messy["load_list"], [row for row in messy["responses"] if row[0] % 3])
    outcomes = expected.load(messy["load_list"], messy["responses"])

    load(messy_store, load_list_df, responses_df.filter("fetch_seq % 3 != 0"))
    snapshot = retry(messy_store, load_list_df, responses_df)
    assert_same_catalog(snapshot, expected.tables)
    assert not any(
        snapshot.written(name).isEmpty() for name in ("works", "ratings", "editions")
    )
    assert_same_rows(snapshot[REPORT].select("listed_wid", "outcome"), outcomes.items())
    assert_same_rows(
        snapshot[REJECTS], connect_duckdb(messy_dir).execute(INGEST_REJECTS).fetchall()
    )
    assert_same_catalog(retry(messy_store, load_list_df, responses_df), expected.tables)


def test_ingest_retry_reports_rows_added_per_run(spark, messy, messy_dir):
    catalog, expected = SequentialCatalog(messy), []
    on_time_responses = [row for row in messy["responses"] if row[0] % 5]
    for run, responses in enumerate((on_time_responses, messy["responses"]), 1):
        counts_before = {name: len(rows) for name, rows in catalog.tables.items()}
        catalog.load(messy["load_list"], responses)
        for name, table_def in TABLES.items():
            for row in catalog.tables[name][counts_before[name] :]:
                values = [
                    v
                    for column, v in zip(table_def.columns, row)
                    if column != table_def.serial
                ]
                expected.append(
                    (run, name, [None if v is None else str(v) for v in values])
                )
    assert_same_rows(ingest_retry(spark, messy_dir), expected)
